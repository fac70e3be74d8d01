WITH changes AS (
    SELECT log_id, process_name, logged_at, message, extra.topic AS topic,
        unnest(list_distinct(extra.partitions))::BIGINT AS partition_id
    FROM logs WHERE message IN ('assigned', 'revoked') AND extra.topic IS NOT NULL
)
SELECT a.log_id, a.partition_id, a.topic, a.process_name, a.logged_at AS owned_from, b.logged_at AS owned_until,
    CASE WHEN b.message IS NULL THEN 'open' WHEN b.message = 'revoked' THEN 'revoked'
        WHEN b.process_name = a.process_name THEN 'reassigned' ELSE 'takeover' END AS ended_by
FROM changes a LEFT JOIN changes b ON a.topic = b.topic AND a.partition_id = b.partition_id
    AND (b.logged_at, b.log_id) > (a.logged_at, a.log_id)
    AND (b.message = 'assigned' OR b.process_name = a.process_name)
WHERE a.message = 'assigned'
QUALIFY row_number() OVER (PARTITION BY a.log_id, a.partition_id ORDER BY b.logged_at, b.log_id) = 1
