SELECT topic, rows_read, rows_read - count(*) AS reread, count(*) - count(match_id) AS without_id,
    count(DISTINCT match_id) AS events,
    count(DISTINCT msg_value) FILTER (match_id IS NOT NULL) - count(DISTINCT match_id) AS altered,
    count(match_id) - count(DISTINCT msg_value) FILTER (match_id IS NOT NULL) AS republished
FROM decoded JOIN (SELECT topic, count(*) AS rows_read FROM reads GROUP BY topic) USING (topic)
GROUP BY topic, rows_read
