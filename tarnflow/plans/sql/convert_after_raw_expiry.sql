FROM lake
UNION ALL
SELECT * EXCLUDE (object_key, line_no) FROM cleaned
WHERE object_key NOT IN (
    SELECT object_key FROM listed JOIN outputs USING (folder_day)
    WHERE store_name = 'local' AND modified_at <= converted_at)
