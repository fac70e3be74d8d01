WITH workers AS (
    SELECT run_id, worker_role, worker_id, duration_s, count(*) FILTER (succeeded) AS events,
        count(*) FILTER (NOT succeeded) AS errors, median(measured_ms) AS median_ms
    FROM samples JOIN load_runs USING (run_id) GROUP BY ALL
)
SELECT run_id, worker_role, worker_id, events, errors, if(duration_s > 0, events / duration_s, NULL) AS eps,
    events / nullif(sum(events) OVER (PARTITION BY run_id, worker_role), 0) AS role_share, median_ms
FROM workers
