WITH missing AS (
    SELECT object_key, count(*) AS missing FROM cleaned c
    ANTI JOIN lake l ON c.event_id = l.event_id AND c.folder_day = l.folder_day
        AND (c.event_type, c.user_id, c.event_timestamp, c.device, c.location, c.amount)
        IS NOT DISTINCT FROM (l.event_type, l.user_id, l.event_timestamp, l.device, l.location, l.amount)
    GROUP BY object_key
), files AS (
    SELECT object_key, count(*) AS lines, sum(strlen(line_text) + 1)::BIGINT AS bytes, object_key IN (
        SELECT object_key FROM listed WHERE store_name = 'local' AND modified_at < TIMESTAMP '2025-12-30') AS is_old
    FROM raw_lines GROUP BY object_key
)
SELECT object_key,
    CASE WHEN folder_day IS NULL THEN 'skipped' WHEN NOT is_old THEN 'recent'
        WHEN missing > 0 THEN 'held' ELSE 'expired' END AS status,
    lines,
    CASE WHEN status IN ('held', 'expired') THEN coalesce(missing, 0) END AS missing_lines,
    if(status = 'expired', bytes, 0) AS freed_bytes
FROM files JOIN raw_keys USING (object_key) LEFT JOIN missing USING (object_key)
