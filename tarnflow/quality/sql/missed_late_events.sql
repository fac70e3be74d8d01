WITH looked_up AS (
    SELECT folder_day, event_id, event_id IN (SELECT event_id FROM lake) AS known,
        bool_or(EXISTS (
            FROM lake l WHERE l.event_id = c.event_id
                AND (l.event_type, l.user_id, l.event_timestamp, l.device, l.location, l.amount)
                IS NOT DISTINCT FROM (c.event_type, c.user_id, c.event_timestamp, c.device, c.location, c.amount)
        )) AS same
    FROM cleaned c SEMI JOIN outputs USING (folder_day) WHERE event_id <> '' GROUP BY folder_day, event_id
)
SELECT folder_day, count(*) AS events, count(*) FILTER (same) AS converted,
    count(*) FILTER (known AND NOT same) AS corrected, count(*) FILTER (NOT known) AS missing
FROM looked_up GROUP BY folder_day
