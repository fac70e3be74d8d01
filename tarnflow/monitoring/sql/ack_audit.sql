WITH positions AS (
    SELECT topic, partition_id,
        CASE WHEN count(appended_at) = 0 THEN 'message_missing' WHEN count(acked_at) = 0 THEN 'unacked'
            WHEN NOT bool_or(is_object) THEN 'unreadable'
            WHEN bool_or(acks.event_id IS NOT DISTINCT FROM decoded.event_id) THEN 'matched'
            ELSE 'wrong_event' END AS verdict
    FROM acks FULL JOIN decoded USING (topic, partition_id, msg_offset) GROUP BY topic, partition_id, msg_offset
)
SELECT topic, partition_id, count(*) AS positions, count(*) FILTER (verdict = 'message_missing') AS message_missing,
    count(*) FILTER (verdict = 'unacked') AS unacked, count(*) FILTER (verdict = 'unreadable') AS unreadable,
    count(*) FILTER (verdict = 'matched') AS matched, count(*) FILTER (verdict = 'wrong_event') AS wrong_event
FROM positions GROUP BY ALL
