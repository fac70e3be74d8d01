WITH compared AS (
    SELECT object_key,
        CASE WHEN here.store_name IS NULL THEN 'bucket_only' WHEN there.store_name IS NULL THEN 'missing'
            WHEN here.size_bytes <> there.size_bytes OR here.checksum <> there.checksum THEN 'differs'
            ELSE 'in_sync' END AS status
    FROM (FROM raw_objects WHERE store_name = 'local') here
        FULL JOIN (FROM raw_objects WHERE store_name = 'bucket') there USING (object_key)
)
SELECT compared.object_key, status, count(line_no) AS copied_lines,
    coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS copied_bytes
FROM compared LEFT JOIN raw_lines ON raw_lines.object_key = compared.object_key AND status IN ('missing', 'differs')
GROUP BY ALL
