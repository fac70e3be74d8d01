SELECT topic, appended_at::DATE AS append_day, count(*) AS messages,
    count(*) FILTER (reason = 'null_value') AS null_value, count(*) FILTER (reason = 'bad_utf8') AS bad_utf8,
    count(*) FILTER (reason = 'bad_json') AS bad_json, count(*) FILTER (reason = 'not_object') AS not_object,
    count(*) FILTER (is_object) AS decoded, count(*) FILTER (NOT is_object) / count(*) AS reject_rate
FROM decoded GROUP BY ALL
