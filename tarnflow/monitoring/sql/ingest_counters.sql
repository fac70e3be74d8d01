WITH days AS (
    SELECT process_name, logged_at::DATE AS log_day,
        coalesce(sum(extra.event_count) FILTER (message = 'save_ok'), 0)::BIGINT AS events_processed,
        count(*) FILTER (message = 'save_ok') AS batches_processed,
        count(*) FILTER (message = 'save_failed') AS save_failures,
        count(*) FILTER (message = 'save_dead_letter') AS dead_letters,
        coalesce(sum(extra.event_count) FILTER (message = 'save_dead_letter'), 0)::BIGINT AS dead_events
    FROM logs WHERE message IN ('save_ok', 'save_failed', 'save_dead_letter') GROUP BY ALL
)
SELECT *, (sum(events_processed) OVER (PARTITION BY process_name ORDER BY log_day))::BIGINT AS events_to_date FROM days
