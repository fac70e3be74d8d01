WITH expired AS (
    SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS is_unread
    FROM messages JOIN (SELECT DISTINCT group_id, topic FROM commits) USING (topic)
        LEFT JOIN latest_commits USING (group_id, topic, partition_id)
    WHERE appended_at < (SELECT max(appended_at) FROM messages) - INTERVAL 168 HOUR
)
SELECT group_id, topic, partition_id, count(*) AS expiring, count(*) FILTER (is_unread) AS unread,
    coalesce(sum(octet_length(msg_value)) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
    min(appended_at) FILTER (is_unread) AS oldest_unread_at
FROM expired GROUP BY ALL
