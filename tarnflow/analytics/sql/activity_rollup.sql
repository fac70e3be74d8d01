SELECT CASE grouping(folder_day, location, device) WHEN 0 THEN 'device' WHEN 1 THEN 'location' WHEN 3 THEN 'day'
        ELSE 'total' END AS grain,
    folder_day, location, device, count(*) AS events, count(DISTINCT user_id) AS users,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(amount) FILTER (event_type = 'purchase' AND isfinite(amount)), 0) AS revenue
FROM (SELECT DISTINCT * FROM lake) GROUP BY ROLLUP (folder_day, location, device) HAVING count(*) > 0
