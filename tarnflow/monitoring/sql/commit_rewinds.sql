WITH steps AS (
    SELECT *, row_number() OVER history AS step, lag(next_offset) OVER history AS from_offset FROM commits
    WINDOW history AS (PARTITION BY group_id, topic, partition_id ORDER BY committed_at, commit_id)
)
SELECT commit_id, group_id, topic, partition_id, committed_at, from_offset, next_offset AS to_offset,
    (SELECT count(*) FROM messages m WHERE m.topic = r.topic AND m.partition_id = r.partition_id
        AND m.msg_offset >= r.next_offset AND m.msg_offset < r.from_offset) AS reread,
    (SELECT min(s.committed_at) FROM steps s WHERE s.group_id = r.group_id AND s.topic = r.topic
        AND s.partition_id = r.partition_id AND s.step > r.step AND s.next_offset >= r.from_offset) AS caught_up_at
FROM steps r WHERE next_offset < from_offset
