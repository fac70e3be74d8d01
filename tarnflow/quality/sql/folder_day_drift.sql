SELECT folder_day, instant::DATE AS utc_day, count(*) AS events,
    count(*) FILTER (instant IS NOT NULL AND has_offset) AS with_offset, (instant::DATE - folder_day)::INT AS days_off
FROM parsed_lines WHERE is_object AND folder_day IS NOT NULL GROUP BY ALL
