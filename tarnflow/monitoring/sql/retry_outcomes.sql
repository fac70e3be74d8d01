WITH batches AS (
    SELECT extra.batch_id AS batch_id, count(*) FILTER (message = 'save_failed') AS failed_tries,
        first({process_name: process_name, logged_at: logged_at, error: extra.error} ORDER BY logged_at, log_id)
            FILTER (message = 'save_failed') AS failure,
        min(logged_at) FILTER (message = 'save_ok') AS saved_at,
        min(logged_at) FILTER (message = 'save_dead_letter') AS lettered_at
    FROM logs WHERE extra.batch_id IS NOT NULL GROUP BY ALL
)
SELECT batch_id, failure.process_name AS process_name, failure.logged_at AS first_failed_at, failed_tries,
    string_split(failure.error, chr(10))[1] AS first_error,
    CASE WHEN saved_at IS NOT NULL THEN 'saved' WHEN lettered_at IS NOT NULL THEN 'dead_lettered'
        ELSE 'unresolved' END AS outcome,
    (epoch_us(coalesce(saved_at, lettered_at)) - epoch_us(failure.logged_at)) / 1e6 AS resolved_after_s
FROM batches WHERE failed_tries > 0
