WITH top_keys AS (
    SELECT topic, partition_id, lower(hex(msg_key)) AS top_key_hex, count(*) AS n
    FROM messages WHERE msg_key IS NOT NULL GROUP BY topic, partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, top_key_hex) = 1
), loads AS (
    SELECT topic, partition_id, count(*) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, count(DISTINCT msg_key) AS distinct_keys
    FROM messages GROUP BY ALL
)
SELECT loads.*, messages / sum(messages) OVER (PARTITION BY topic) AS share,
    messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio, top_key_hex, coalesce(n, 0) AS top_key_messages
FROM loads LEFT JOIN top_keys USING (topic, partition_id)
