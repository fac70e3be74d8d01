SELECT user_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(amount) FILTER (event_type = 'purchase' AND isfinite(amount)), 0) AS amount_total,
    last(event_type ORDER BY event_timestamp, event_id, event_type) AS last_event_type,
    last(device ORDER BY event_timestamp, event_id, event_type, device NULLS FIRST) AS last_device
FROM lake WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY user_id
