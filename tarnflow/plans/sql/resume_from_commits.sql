SELECT topic, partition_id, positions.next_offset AS resumed_at, min(msg_offset) AS first_offset, count(*) AS messages,
    count(*) FILTER (is_object) AS decoded, max(msg_offset) + 1 AS next_offset
FROM decoded LEFT JOIN (FROM latest_commits WHERE group_id = 'audit-reader') positions USING (topic, partition_id)
WHERE positions.next_offset IS NULL OR msg_offset >= positions.next_offset GROUP BY ALL
