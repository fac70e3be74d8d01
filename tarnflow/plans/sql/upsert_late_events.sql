WITH winners AS (
    SELECT cleaned.* EXCLUDE (object_key, line_no)
    FROM cleaned LEFT JOIN (SELECT object_key, modified_at FROM listed WHERE store_name = 'local') USING (object_key)
    WHERE event_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY modified_at DESC NULLS LAST, object_key DESC, line_no DESC) = 1
)
SELECT *, if(event_id IN (SELECT event_id FROM lake), 'updated', 'inserted') AS origin FROM winners
UNION ALL SELECT *, 'kept' FROM lake ANTI JOIN winners USING (event_id)
