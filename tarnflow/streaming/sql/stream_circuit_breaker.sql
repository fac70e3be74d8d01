WITH outcomes AS (
    SELECT *, message LIKE '%ok' AS worked,
        count(*) FILTER (message LIKE '%ok') OVER (PARTITION BY process_name ORDER BY logged_at DESC, log_id DESC)
            AS successes_left
    FROM logs WHERE message IN ('save_failed', 'send_failed', 'save_ok', 'send_ok')
)
SELECT list(log_id ORDER BY logged_at, log_id)[3] AS opened_log_id, process_name,
    list(logged_at ORDER BY logged_at)[3] AS opened_at, max(logged_at) FILTER (worked) AS closed_at,
    count(*) FILTER (NOT worked) AS failures
FROM outcomes GROUP BY process_name, successes_left HAVING failures >= 3
