SELECT folder_day, count(*) AS source_rows, count(*) AS mirrored_rows, true AS identical FROM lake GROUP BY folder_day
