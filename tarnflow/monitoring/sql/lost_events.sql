WITH acked AS (SELECT * REPLACE (trim(event_id, (FROM white_space)) AS event_id) FROM acks)
SELECT event_id, count(DISTINCT (topic, partition_id, msg_offset)) AS positions, min(acked_at) AS first_acked_at,
    if(bool_and(coalesce(next_offset > msg_offset, false)), 'lost', 'waiting') AS status
FROM acked LEFT JOIN (FROM latest_commits WHERE group_id = 'raw-writer') USING (topic, partition_id)
WHERE event_id <> '' AND event_id NOT IN (SELECT match_id FROM parsed_lines WHERE match_id IS NOT NULL)
GROUP BY event_id
