WITH marks AS (
    SELECT *, if(message = 'started', 0, extra.events_total) AS total FROM logs
    WHERE message = 'started' OR (message = 'metrics' AND extra.events_total IS NOT NULL)
), intervals AS (
    SELECT *, total - lag(total) OVER readings AS growth,
        epoch_us(logged_at) - epoch_us(lag(logged_at) OVER readings) AS micros
    FROM marks WINDOW readings AS (PARTITION BY process_name ORDER BY logged_at, log_id)
)
SELECT log_id, process_name, logged_at, if(growth < 0, total, growth) AS events, micros / 1e6 AS elapsed_s,
    events / nullif(elapsed_s, 0) AS events_per_s,
    sign(total) * ((abs(total)::HUGEINT * 200000000 + micros) // nullif(2 * micros, 0)) / 100 AS reported_eps
FROM intervals WHERE message = 'metrics' AND micros IS NOT NULL
