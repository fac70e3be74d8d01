SELECT topic, partition_id, count(*) FILTER (is_json) AS received, count(*) FILTER (NOT is_json) AS errors,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM decoded_reads WHERE appended_at >= TIMESTAMP '2026-01-03' GROUP BY ALL
