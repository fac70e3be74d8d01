SELECT appended_at::DATE AS append_day,
    CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'under_1m' WHEN delay < 3600 THEN 'under_1h'
        WHEN delay < 86400 THEN 'under_1d' ELSE 'days_late' END AS band,
    count(*) AS messages, max(delay) AS max_delay_s, count(*) FILTER (written_day < appended_at::DATE) AS past_day
FROM (SELECT *, (epoch_us(appended_at) - epoch_us(instant)) / 1e6 AS delay FROM decoded WHERE reason IS NULL)
GROUP BY ALL
