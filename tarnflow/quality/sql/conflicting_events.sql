SELECT event_id, count(*) AS copies,
    count(DISTINCT (event_type, user_id, event_timestamp, device, location, amount)) AS versions,
    concat_ws(',',
        if(count(DISTINCT [event_type]) > 1, 'event_type', NULL),
        if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
        if(count(DISTINCT [event_timestamp]) > 1, 'event_timestamp', NULL),
        if(count(DISTINCT [device]) > 1, 'device', NULL),
        if(count(DISTINCT [location]) > 1, 'location', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL)) AS differing,
    min(folder_day) AS first_day, max(folder_day) AS last_day
FROM lake WHERE event_id <> '' GROUP BY event_id HAVING versions > 1
