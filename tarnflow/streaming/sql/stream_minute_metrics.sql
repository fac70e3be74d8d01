SELECT date_trunc('minute', instant) AS window_start, trim(event_type, spaces) AS event_type, count(*) AS events,
    count(*) / 60 AS events_per_s
FROM decoded_reads WHERE reason IS NULL GROUP BY ALL
