WITH ticks AS (
    SELECT run_id, floor((epoch_us(sampled_at) - epoch_us(started_at)) / 1e6)::BIGINT AS run_second, target_eps,
        count(*) FILTER (succeeded AND worker_role = 'producer') AS sent,
        count(*) FILTER (succeeded AND worker_role = 'consumer') AS received, count(*) FILTER (NOT succeeded) AS errors,
        avg(measured_ms) FILTER (worker_role = 'producer') AS mean_send_ms
    FROM samples JOIN load_runs USING (run_id) WHERE worker_role IN ('producer', 'consumer') GROUP BY ALL
)
SELECT * EXCLUDE (target_eps), (sum(sent) OVER (PARTITION BY run_id ORDER BY run_second))::BIGINT AS sent_so_far,
    target_eps * (run_second + 1) - sent_so_far AS behind_target
FROM ticks
