WITH days AS (
    SELECT folder_day, count(DISTINCT object_key) AS files, count(*) AS lines
    FROM raw_lines JOIN raw_keys USING (object_key) WHERE folder_day IS NOT NULL GROUP BY folder_day
), written AS (
    SELECT folder_day, count(*) AS n, sum(amount) AS amount_total
    FROM cleaned ANTI JOIN outputs USING (folder_day) GROUP BY folder_day
)
SELECT folder_day, if(converted_at IS NULL, 'converted', 'skipped') AS status, files, lines,
    coalesce(n, 0) AS rows_written, amount_total
FROM days LEFT JOIN outputs USING (folder_day) LEFT JOIN written USING (folder_day)
