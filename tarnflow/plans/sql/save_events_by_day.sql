WITH dated AS (
    SELECT topic || '_' || queued_at::DATE AS batch_id, outbox_id,
        CASE WHEN event_time >= '0001' AND regexp_full_match(event_time,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            THEN try_cast(event_time[:10] AS DATE) END AS folder_day
    FROM outbox
)
SELECT batch_id, if(count(folder_day) > 0, 'saved', 'no-op') AS status, count(folder_day) AS event_count,
    count(*) - count(folder_day) AS quarantined, count(DISTINCT folder_day) AS day_folders,
    strftime(first(folder_day ORDER BY outbox_id) FILTER (folder_day IS NOT NULL), 'year=%Y/month=%m/day=%d')
        AS first_folder
FROM dated GROUP BY batch_id
