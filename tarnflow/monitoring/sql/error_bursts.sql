WITH trouble AS (
    SELECT *, coalesce(logged_at > lag(logged_at) OVER times + INTERVAL 300 SECOND, true) AS starts
    FROM logs WHERE log_level IN ('WARNING', 'ERROR')
    WINDOW times AS (PARTITION BY process_name ORDER BY logged_at, log_id)
), placed AS (
    SELECT *, max(logged_at) FILTER (starts) OVER (PARTITION BY process_name ORDER BY logged_at) AS started_at
    FROM trouble
), said AS (
    SELECT process_name, started_at, message, max(logged_at) AS last_at, count(*) AS n FROM placed GROUP BY ALL
), bursts AS (
    SELECT process_name, started_at, max(last_at) AS ended_at, sum(n)::BIGINT AS trouble_rows,
        first(message ORDER BY n DESC, message) AS top_message
    FROM said GROUP BY ALL
)
SELECT *, (SELECT min(logged_at) FROM logs WHERE logs.process_name = bursts.process_name AND logged_at > ended_at
    AND message IN ('save_ok', 'send_ok')) AS recovered_at
FROM bursts
