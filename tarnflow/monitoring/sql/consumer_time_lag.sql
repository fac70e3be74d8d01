WITH waits AS (
    SELECT group_id, topic, partition_id, (SELECT max(appended_at) FROM messages) AS newest,
        min(appended_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_waiting_at
    FROM messages JOIN (SELECT DISTINCT group_id, topic FROM commits) USING (topic)
        LEFT JOIN latest_commits USING (group_id, topic, partition_id)
    GROUP BY group_id, topic, partition_id
), activity AS (SELECT group_id, topic, partition_id, max(committed_at) AS last_commit_at FROM commits GROUP BY ALL)
SELECT group_id, topic, partition_id, oldest_waiting_at, last_commit_at,
    coalesce((epoch_us(newest) - epoch_us(oldest_waiting_at)) / 1e6, 0) AS behind_s,
    CASE WHEN behind_s <= 3600 THEN 'ok' WHEN last_commit_at >= newest - INTERVAL 1 HOUR THEN 'behind'
        ELSE 'stalled' END AS status
FROM waits LEFT JOIN activity USING (group_id, topic, partition_id)
