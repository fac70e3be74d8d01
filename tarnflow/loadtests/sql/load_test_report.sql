WITH roles AS (
    SELECT run_id, worker_role, count(*) FILTER (succeeded) AS events, count(*) FILTER (NOT succeeded) AS errors,
        count(measured_ms) AS n, list(measured_ms ORDER BY measured_ms NULLS LAST) AS x
    FROM (SELECT run_id, unnest(['producer', 'consumer']) AS worker_role FROM load_runs)
        LEFT JOIN samples USING (run_id, worker_role)
    GROUP BY ALL
), ranks AS (
    SELECT *, [{h: p * (n + 1) / 100, j: greatest(least(p * (n + 1) // 100, n - 1), 1)} FOR p IN [50, 95, 99]] AS cuts
    FROM roles
), figures AS (
    SELECT *, [coalesce(x[c.j] + (c.h - c.j) * (x[c.j + 1] - x[c.j]), x[1], 0) FOR c IN cuts] AS q
    FROM ranks
)
SELECT run_id, s.events AS send_events, s.errors AS send_errors,
    if(duration_s > 0, s.events / duration_s, NULL) AS send_eps,
    s.q[1] AS send_p50, s.q[2] AS send_p95, s.q[3] AS send_p99, r.events AS recv_events, r.errors AS recv_errors,
    if(duration_s > 0, r.events / duration_s, NULL) AS recv_eps,
    r.q[1] AS recv_p50, r.q[2] AS recv_p95, r.q[3] AS recv_p99,
    if(s.events > 0, 100 * (s.events - s.errors) / s.events, 0) AS success_rate, s.q[2] + r.q[2] AS end_to_end_ms,
    greatest(s.events - r.events, 0) AS data_loss,
    duration_s > 0 AND 10 * s.events >= 9 * target_eps::HUGEINT * duration_s AS throughput_met,
    s.q[2] < 100 AS latency_ok,
    CASE WHEN 1000 * s.errors < s.events THEN 'excellent' WHEN 100 * s.errors < s.events THEN 'good'
        ELSE 'poor' END AS reliability
FROM load_runs JOIN (FROM figures WHERE worker_role = 'producer') s USING (run_id)
    JOIN (FROM figures WHERE worker_role = 'consumer') r USING (run_id)
