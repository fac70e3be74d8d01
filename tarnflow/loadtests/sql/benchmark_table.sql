WITH configurations AS (
    SELECT num_producers, num_consumers, target_eps, count(*) AS runs, sum(duration_s) AS total_s
    FROM load_runs GROUP BY ALL
), pooled AS (
    SELECT num_producers, num_consumers, target_eps, count(*) FILTER (succeeded) AS sent, count(*) AS tried,
        count(measured_ms) AS n, list(measured_ms ORDER BY measured_ms NULLS LAST) AS x
    FROM load_runs JOIN samples USING (run_id) WHERE worker_role = 'producer' GROUP BY ALL
), ranks AS (SELECT *, 95 * (n + 1) / 100 AS h, greatest(least(95 * (n + 1) // 100, n - 1), 1) AS j FROM pooled)
SELECT num_producers, num_consumers, target_eps, runs,
    if(total_s > 0, coalesce(sent, 0) / total_s, NULL) AS achieved_eps, 100 * (tried - sent) / tried AS error_rate,
    coalesce(x[j] + (h - j) * (x[j + 1] - x[j]), x[1], 0) AS p95_ms
FROM configurations LEFT JOIN ranks USING (num_producers, num_consumers, target_eps)
