WITH top_errors AS (
    SELECT run_id, worker_role, error_text AS top_error, count(*) AS n FROM samples WHERE NOT succeeded
    GROUP BY run_id, worker_role, error_text
    QUALIFY row_number() OVER (PARTITION BY run_id, worker_role ORDER BY n DESC, error_text) = 1
)
SELECT run_id, worker_role, count(*) AS attempts, count(error_text) AS errors,
    100 * count(*) FILTER (succeeded) / count(*) AS success_rate, top_error, coalesce(n, 0) AS top_error_count
FROM samples LEFT JOIN top_errors USING (run_id, worker_role) GROUP BY ALL
