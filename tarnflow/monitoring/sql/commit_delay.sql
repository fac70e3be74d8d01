WITH delays AS (
    SELECT group_id, topic, partition_id,
        (epoch_us(min(committed_at) FILTER (next_offset > msg_offset)) - epoch_us(appended_at)) / 1e6 AS delay
    FROM messages JOIN commits USING (topic, partition_id)
    GROUP BY group_id, topic, partition_id, msg_offset, appended_at
)
SELECT group_id, topic, partition_id, count(*) AS messages, count(*) - count(delay) AS uncovered,
    avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM delays GROUP BY ALL
