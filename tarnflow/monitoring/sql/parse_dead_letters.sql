WITH described AS (
    SELECT letter_id, fields[if(side = 'consumer', 'original_topic', 'producer_topic')] ->> '$' AS source_topic,
        fields['batch_id'] ->> '$' AS batch_id, fields['consumer_group'] ->> '$' AS consumer_group,
        fields['error'] ->> '$' AS error,
        CASE WHEN json_type(fields['timestamp']) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN fields['timestamp']::DOUBLE END AS failed_epoch_s,
        (SELECT count(*) FROM letter_elements e WHERE e.letter_id = l.letter_id AND list_side = l.side AND is_object)
            AS events,
        json_array_length(fields[if(side = 'consumer', 'events', 'failed_events')])::BIGINT AS elements
    FROM letters_read l WHERE side <> 'unreadable'
)
SELECT letter_id, side, source_topic, batch_id, consumer_group, error, failed_epoch_s, events,
    elements - events AS other_elements,
    if(letter_body IS NULL, NULL, nullif(min(letter_id) OVER (PARTITION BY letter_body), letter_id)) AS repeat_of
FROM letters_read LEFT JOIN described USING (letter_id)
