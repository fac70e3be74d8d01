WITH firsts AS (
    SELECT *, count(DISTINCT letter_id) OVER (PARTITION BY match_id) AS letters,
        CASE WHEN event_time >= '0001' AND regexp_full_match(event_time,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            THEN try_cast(event_time[:10] AS DATE) END AS written_day
    FROM letter_elements WHERE list_side = side AND match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY letter_id, element_no) = 1
)
SELECT match_id AS event_id, letter_id, side, letters,
    CASE WHEN is_stored THEN 'already_stored' WHEN written_day IS NULL THEN 'bad_timestamp'
        ELSE 'replayed' END AS outcome,
    if(outcome = 'replayed', written_day, NULL) AS folder_day
FROM firsts LEFT JOIN (SELECT DISTINCT match_id, true AS is_stored FROM parsed_lines) USING (match_id)
