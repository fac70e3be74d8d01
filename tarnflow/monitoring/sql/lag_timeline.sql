WITH hours AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2025-12-27 01:00:00', TIMESTAMP '2026-01-06', INTERVAL 1 HOUR)) AS as_of
    FROM (SELECT DISTINCT group_id, topic FROM commits)
), ends AS (
    SELECT group_id, topic, as_of, partition_id, min(msg_offset) AS lowest, max(msg_offset) + 1 AS end_offset
    FROM hours JOIN messages USING (topic) WHERE appended_at < as_of GROUP BY ALL
), positions AS (
    SELECT group_id, topic, as_of, partition_id, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM hours JOIN commits USING (group_id, topic) WHERE committed_at < as_of GROUP BY ALL
), lags AS (
    SELECT group_id, topic, as_of, greatest(end_offset - coalesce(next_offset, lowest), 0) AS lag
    FROM ends LEFT JOIN positions USING (group_id, topic, as_of, partition_id)
)
SELECT group_id, topic, as_of, coalesce(sum(lag), 0)::BIGINT AS total_lag, coalesce(max(lag), 0) AS max_lag,
    count(*) FILTER (lag > 0) AS lagging_partitions
FROM hours LEFT JOIN lags USING (group_id, topic, as_of) GROUP BY ALL
