WITH first_queued AS (
    SELECT DISTINCT ON (id) trim(event_id, spaces) AS id, topic, queued_at::DATE AS queue_day
    FROM (SELECT *, (FROM white_space) AS spaces FROM outbox) ORDER BY id, outbox_id
), traced AS (
    SELECT topic, queue_day,
        id IN (SELECT trim(event_id, (FROM white_space)) FROM acks WHERE event_id IS NOT NULL) AS is_acked,
        id IN (SELECT match_id FROM decoded WHERE match_id IS NOT NULL) AS is_in_topic,
        id IN (SELECT match_id FROM parsed_lines WHERE match_id IS NOT NULL) AS is_stored,
        id IN (SELECT match_id FROM letter_elements WHERE match_id IS NOT NULL) AS is_lettered
    FROM first_queued WHERE id <> ''
)
SELECT topic, queue_day, count(*) AS queued, count(*) FILTER (is_acked) AS acked,
    count(*) FILTER (is_in_topic) AS in_topic, count(*) FILTER (is_stored) AS stored,
    count(*) FILTER (is_lettered) AS dead_lettered,
    count(*) FILTER (NOT (is_in_topic OR is_stored OR is_lettered)) AS vanished
FROM traced GROUP BY ALL
