WITH files AS (
    SELECT *, object_key IS NOT NULL AND (converted_at IS NULL OR modified_at > converted_at) AS waits
    FROM (FROM listed WHERE store_name = 'local' AND folder_day IS NOT NULL) FULL JOIN outputs USING (folder_day)
)
SELECT folder_day,
    CASE WHEN converted_at IS NULL THEN 'pending' WHEN count(object_key) = 0 THEN 'processed_only'
        WHEN bool_or(waits) THEN 'stale' ELSE 'current' END AS status,
    count(object_key) AS raw_files, converted_at, count(*) FILTER (waits) AS waiting_files,
    coalesce(sum(size_bytes) FILTER (waits), 0)::BIGINT AS waiting_bytes
FROM files GROUP BY folder_day, converted_at
