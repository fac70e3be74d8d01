SELECT topic, partition_id, msg_offset, appended_at, reason, octet_length(msg_value) AS value_bytes
FROM decoded WHERE reason IS NOT NULL
