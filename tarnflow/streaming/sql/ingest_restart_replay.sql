SELECT written_day AS folder_day, count(*) AS messages, count(DISTINCT event_id) FILTER (reason IS NULL) AS event_ids
FROM decoded GROUP BY written_day
