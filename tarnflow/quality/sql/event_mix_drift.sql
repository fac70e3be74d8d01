WITH expected AS (
    SELECT folder_day, unnest(['click', 'login', 'logout', 'purchase', 'other']) AS kind,
        unnest([0.5, 0.2, 0.1, 0.2, 0])::DOUBLE AS expected_share
    FROM (SELECT DISTINCT folder_day FROM lake)
), seen AS (
    SELECT folder_day, if(event_type IN ('click', 'login', 'logout', 'purchase'), event_type, 'other') AS kind,
        count(*) AS n
    FROM lake GROUP BY ALL
), shares AS (
    SELECT folder_day, kind AS event_type, coalesce(n, 0) AS events,
        coalesce(n, 0) / sum(n) OVER (PARTITION BY folder_day) AS share, expected_share
    FROM expected LEFT JOIN seen USING (folder_day, kind)
)
SELECT *, sum(abs(share - expected_share)) OVER (PARTITION BY folder_day) / 2 AS day_drift FROM shares
