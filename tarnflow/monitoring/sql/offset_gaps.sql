WITH gaps AS (
    SELECT topic, partition_id, lag(msg_offset) OVER offsets + 1 AS gap_start, msg_offset - 1 AS gap_end,
        lag(appended_at) OVER offsets AS before_at, appended_at AS after_at
    FROM messages WINDOW offsets AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic, partition_id, gap_start, gap_end, gap_end - gap_start + 1 AS missing,
    (SELECT count(DISTINCT msg_offset) FROM acks a
        WHERE a.topic = g.topic AND a.partition_id = g.partition_id AND msg_offset BETWEEN gap_start AND gap_end)
        AS acked,
    before_at, after_at
FROM gaps g WHERE gap_start <= gap_end
