WITH roles AS (
    SELECT worker_role, count(measured_ms) AS n, list(measured_ms ORDER BY measured_ms NULLS LAST) AS x
    FROM (SELECT unnest(['producer', 'consumer']) AS worker_role) LEFT JOIN samples USING (worker_role) GROUP BY ALL
), ranks AS (
    SELECT *, [{h: p * (n + 1) / 100, j: greatest(least(p * (n + 1) // 100, n - 1), 1)} FOR p IN [50, 95, 99]] AS cuts
    FROM roles
), figures AS (
    SELECT *, [coalesce(x[c.j] + (c.h - c.j) * (x[c.j + 1] - x[c.j]), x[1], 0) FOR c IN cuts] AS q
    FROM ranks
)
SELECT worker_role, n AS samples, q[1] AS p50, q[2] AS p95, q[3] AS p99, coalesce(list_max(x), 0) AS max_ms FROM figures
