WITH gaps AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (PARTITION BY process_name ORDER BY logged_at) AS us
    FROM logs
)
SELECT process_name, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
    count(*) FILTER (message = 'started') AS starts, count(*) FILTER (us > 3600e6) AS silences,
    coalesce(max(us) FILTER (us > 3600e6) / 1e6, 0) AS longest_silence_s,
    max(logged_at) >= (SELECT max(logged_at) FROM logs) - INTERVAL 1 HOUR AS alive
FROM gaps GROUP BY process_name
