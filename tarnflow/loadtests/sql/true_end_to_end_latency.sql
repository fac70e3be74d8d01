WITH sends AS (
    SELECT run_id, event_no, min(epoch_us(sampled_at)) AS sent_us
    FROM samples WHERE succeeded AND worker_role = 'producer' GROUP BY ALL
), receipts AS (
    SELECT run_id, event_no, worker_id, min(epoch_us(sampled_at)) AS received_us
    FROM samples WHERE succeeded AND worker_role = 'consumer' GROUP BY ALL
), runs AS (
    SELECT run_id, count(*) AS n, list_sort(list((received_us - sent_us) / 1000)) AS x
    FROM sends JOIN receipts USING (run_id, event_no) GROUP BY run_id
), ranks AS (
    SELECT *, [{h: p * (n + 1) / 100, j: greatest(least(p * (n + 1) // 100, n - 1), 1)} FOR p IN [50, 95, 99]] AS cuts
    FROM runs
), figures AS (
    SELECT *, [coalesce(x[c.j] + (c.h - c.j) * (x[c.j + 1] - x[c.j]), x[1]) FOR c IN cuts] AS q
    FROM ranks
)
SELECT run_id, n AS deliveries, q[1] AS p50, q[2] AS p95, q[3] AS p99, x[n] AS max_ms FROM figures
