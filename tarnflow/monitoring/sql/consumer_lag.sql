WITH pairs AS (
    SELECT group_id, topic, partition_id FROM commits
    UNION SELECT group_id, topic, partition_id
    FROM (SELECT DISTINCT group_id, topic FROM commits) JOIN messages USING (topic)
), lags AS (
    SELECT group_id, topic, partition_id, max(msg_offset) + 1 AS end_offset, next_offset AS committed_offset,
        greatest(coalesce(max(msg_offset) + 1 - coalesce(next_offset, min(msg_offset)), 0), 0) AS lag,
        count(msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS waiting
    FROM pairs LEFT JOIN latest_commits USING (group_id, topic, partition_id)
        LEFT JOIN messages USING (topic, partition_id)
    GROUP BY group_id, topic, partition_id, next_offset
)
SELECT *, (sum(lag) OVER (PARTITION BY group_id))::BIGINT AS group_lag FROM lags
