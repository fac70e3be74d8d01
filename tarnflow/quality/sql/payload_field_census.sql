SELECT entry.key AS field_name,
    CASE coalesce(json_type(entry.value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
    entry.key IN ('event_id', 'event_type', 'user_id', 'timestamp', 'device', 'location', 'amount') AS documented
FROM (SELECT appended_at, unnest(map_entries(fields)) AS entry FROM decoded WHERE is_object)
GROUP BY ALL
