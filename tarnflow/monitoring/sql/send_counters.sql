SELECT process_name, logged_at::DATE AS log_day,
    coalesce(sum(extra.event_count) FILTER (message = 'send_ok'), 0)::BIGINT AS events_sent,
    count(*) FILTER (message = 'send_ok') AS batches_sent, count(*) FILTER (message = 'send_failed') AS failed_tries,
    count(*) FILTER (message = 'send_gave_up') AS send_failures,
    coalesce(sum(extra.event_count) FILTER (message = 'send_gave_up'), 0)::BIGINT AS events_failed,
    count(*) FILTER (message = 'send_dead_letter') AS dead_letters,
    100 * events_sent / nullif(events_sent + events_failed, 0) AS success_rate
FROM logs WHERE message IN ('send_ok', 'send_failed', 'send_gave_up', 'send_dead_letter')
GROUP BY process_name, log_day
