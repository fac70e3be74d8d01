SELECT written_day AS folder_day, trim(event_type, spaces) AS event_type, count(*) AS events,
    count(DISTINCT trim(user_id, spaces)) AS users,
    sum(amount) FILTER (trim(event_type, spaces) = 'purchase' AND isfinite(amount)) AS amount_total,
    min(instant) AS first_event, max(instant) AS last_event
FROM decoded WHERE reason IS NULL AND event_id IS NOT NULL AND event_type IS NOT NULL AND NOT bad_amount GROUP BY ALL
