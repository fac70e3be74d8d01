SELECT folder_day, count(*) AS events, count(*) - count(event_timestamp) AS null_times,
    count(*) FILTER (event_type = 'purchase') AS purchases, sum(amount) AS amount_total
FROM cleaned GROUP BY folder_day
