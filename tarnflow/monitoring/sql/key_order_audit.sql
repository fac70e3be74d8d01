WITH keyed AS (
    SELECT *, max(instant) OVER (PARTITION BY topic, partition_id, msg_key ORDER BY msg_offset) AS latest
    FROM decoded WHERE msg_key IS NOT NULL
)
SELECT topic, lower(hex(msg_key)) AS key_hex, count(*) AS messages, count(DISTINCT partition_id) AS partitions_used,
    count(*) FILTER (json_type(fields['user_id']) = 'VARCHAR' AND encode(user_id) <> msg_key) AS wrong_user,
    count(*) FILTER (instant < latest) AS out_of_order
FROM keyed GROUP BY ALL
