WITH timed AS (
    SELECT *, object_key IN (
        SELECT object_key FROM listed WHERE store_name = 'local' AND modified_at < TIMESTAMP '2026-01-02') AS early
    FROM parsed_lines WHERE folder_day IS NOT NULL
)
SELECT folder_day, count(DISTINCT object_key) FILTER (early) AS early_files,
    count(DISTINCT object_key) FILTER (NOT early) AS late_files,
    count(*) FILTER (early AND outcome = 'kept') AS rows_first, count(*) FILTER (outcome = 'kept') AS rows_final,
    if(bool_and(early), 1, 2) AS last_run
FROM timed GROUP BY folder_day
