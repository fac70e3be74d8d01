WITH marked AS (
    SELECT *, row_number() OVER journey AS step,
        coalesce(event_type = 'login' OR lag(event_type) OVER journey = 'logout'
            OR event_timestamp > lag(event_timestamp) OVER journey + INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT user_id, event_timestamp, event_id, event_type FROM lake)
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW journey AS (PARTITION BY user_id ORDER BY event_timestamp, event_id, event_type)
), numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY step) AS session_no FROM marked)
SELECT user_id, session_no, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases, arg_max(event_type, step) = 'logout' AS logged_out
FROM numbered GROUP BY ALL
