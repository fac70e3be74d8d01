SELECT try_cast(event_time[:10] AS DATE) AS folder_day, count(*) AS raw_lines,
    count(*) FILTER (event_id IS NOT NULL AND event_type IS NOT NULL) AS events, 'file' AS store
FROM outbox
WHERE folder_day IS NOT NULL AND event_time >= '0001' AND regexp_full_match(event_time,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
GROUP BY folder_day
