WITH stored AS (
    SELECT batch_id, count(DISTINCT object_key) AS n_files, count(*) AS n_lines, min(folder_day) AS first_day,
        max(folder_day) AS last_day
    FROM raw_lines JOIN raw_keys USING (object_key) WHERE batch_id IS NOT NULL GROUP BY batch_id
), saved AS (
    SELECT extra.batch_id AS batch_id, extra.event_count AS logged_count
    FROM logs WHERE message = 'save_ok' AND extra.batch_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extra.batch_id ORDER BY logged_at DESC, log_id DESC) = 1
)
SELECT batch_id, coalesce(n_files, 0) AS files, coalesce(n_lines, 0) AS lines, first_day, last_day, logged_count,
    CASE WHEN logged_count IS NULL THEN 'unlogged' WHEN lines = logged_count THEN 'ok'
        WHEN lines < logged_count THEN 'short' ELSE 'surplus' END AS status
FROM stored FULL JOIN saved USING (batch_id)
