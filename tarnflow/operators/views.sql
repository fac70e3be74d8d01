-- The views that the plain statements share. All times become UTC clock times, whatever the session's zone.
WITH
outbox AS (SELECT * REPLACE (make_timestamp(epoch_us(queued_at)) AS queued_at) FROM outbox_events),
reads AS (SELECT * REPLACE (make_timestamp(epoch_us(appended_at)) AS appended_at) FROM topic_messages),
messages AS (SELECT DISTINCT * FROM reads),
acks AS (SELECT * REPLACE (make_timestamp(epoch_us(acked_at)) AS acked_at) FROM delivery_acks),
commits AS (SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at) FROM offset_commits),
lake AS (SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM lake_events),
logs AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at) FROM service_logs),
latest_commits AS (
    SELECT group_id, topic, partition_id, next_offset FROM commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
),
samples AS (
    SELECT *, error_text IS NULL AS succeeded,
        CASE WHEN error_text IS NULL AND isfinite(latency_ms) THEN latency_ms END AS measured_ms
    FROM load_samples
),

-- The characters that trimming removes.
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS spaces FROM range(1, 12289) codes(code)
    WHERE regexp_matches(chr(code::INT), '[\t-\r\x1c-\x1f\x85\pZ]')
),

-- DuckDB lets trailing commas, NaN and Infinity pass, and takes the first of a repeated name.
texts AS (
    SELECT try(decode(msg_value)) AS body FROM topic_messages
    UNION SELECT line_text FROM raw_lines
    UNION SELECT letter_body FROM dead_letters
),
checked_texts AS (
    SELECT body,
        json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') AS is_json,
        CASE WHEN is_json THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM texts
),
members AS (
    SELECT *, CASE WHEN is_object THEN list_reverse(json_keys(body)) END AS names,
        CASE WHEN is_object THEN list_reverse(json_extract(body, '$.*')) END AS contents,
        map_from_entries([(name, contents[list_position(names, name)]) FOR name IN list_distinct(names)]) AS fields
    FROM checked_texts
),
sent_fields AS (
    SELECT body, coalesce(is_json, false) AS is_json, is_object, fields, (FROM white_space) AS spaces,
        fields['event_id'] ->> '$' AS event_id, fields['event_type'] ->> '$' AS event_type,
        fields['user_id'] ->> '$' AS user_id, fields['timestamp'] ->> '$' AS event_time,
        fields['device'] ->> '$' AS device, fields['location'] ->> '$' AS location,
        fields['amount'] ->> '$' AS amount_text
    FROM members
),
time_parts AS (
    SELECT *, regexp_extract(
        event_time,
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['date', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS clock
    FROM sent_fields
),
documents_read AS (
    SELECT * EXCLUDE (clock, amount_text),
        CASE WHEN json_type(fields['event_id']) = 'VARCHAR' THEN nullif(trim(event_id, spaces), '') END AS match_id,
        CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN amount_text::DOUBLE END AS amount,
        amount_text IS NOT NULL AND amount IS NULL AS bad_amount,
        CASE WHEN clock.date >= '0001' THEN try_cast(clock.date AS DATE) END AS written_day,
        clock.sign <> '' AS has_offset,
        written_day + to_hours(('0' || clock.h)::INT) + to_minutes(('0' || clock.m)::INT)
            + to_microseconds(('0' || clock.s)::BIGINT * 1000000 + rpad(clock.fraction, 6, '0')::INT)
            + to_minutes(if(clock.sign = '+', -1, 1) * (('0' || clock.zone_h)::INT * 60 + ('0' || clock.zone_m)::INT))
            AS instant
    FROM time_parts
),
decoded_reads AS (
    SELECT *, CASE WHEN msg_value IS NULL THEN 'null_value' WHEN body IS NULL THEN 'bad_utf8'
        WHEN NOT is_json THEN 'bad_json' WHEN NOT is_object THEN 'not_object'
        WHEN written_day IS NULL THEN 'bad_timestamp' END AS reason
    FROM reads JOIN documents_read ON try(decode(msg_value)) IS NOT DISTINCT FROM body
),
decoded AS (SELECT DISTINCT ON (topic, partition_id, msg_offset) * FROM decoded_reads),

key_days AS (
    SELECT object_key,
        regexp_replace(object_key, '(?s)^data/\w+/events/year=(\d{4})/month=(\d\d)/day=(\d\d)/[^/]*$|.*', '\1-\2-\3')
            AS date_text,
        CASE WHEN date_text >= '0001' THEN try_cast(date_text AS DATE) END AS key_day,
        CASE WHEN object_key LIKE 'data/raw/%.jsonl' THEN key_day END AS raw_day,
        CASE WHEN object_key LIKE 'data/processed/%/events.parquet' THEN key_day END AS processed_day
    FROM (
        SELECT object_key FROM raw_lines UNION SELECT object_key FROM raw_objects
        UNION SELECT object_key FROM processed_objects)
),
raw_keys AS (
    SELECT object_key, raw_day AS folder_day, string_split(object_key, '/')[-1] AS file_name,
        CASE WHEN raw_day IS NOT NULL AND starts_with(file_name, 'events_') THEN file_name[8:-7] END AS batch_id
    FROM key_days
),
listed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(modified_at)) AS modified_at)
    FROM raw_objects JOIN raw_keys USING (object_key)
),
outputs AS (
    SELECT processed_day AS folder_day, make_timestamp(epoch_us(modified_at)) AS converted_at
    FROM processed_objects JOIN key_days USING (object_key) WHERE processed_day IS NOT NULL
),
parsed_lines AS (
    SELECT *, CASE WHEN trim(line_text, spaces) = '' THEN 'blank' WHEN NOT is_object THEN 'unparsed'
        WHEN bad_amount THEN 'bad_amount'
        WHEN event_id IS NULL OR event_type IS NULL OR event_time IS NULL THEN 'missing_required'
        ELSE 'kept' END AS outcome
    FROM raw_lines JOIN raw_keys USING (object_key) JOIN documents_read ON line_text = body
),
cleaned AS (
    SELECT trim(event_id, spaces) AS event_id, trim(event_type, spaces) AS event_type,
        trim(user_id, spaces) AS user_id, instant AS event_timestamp, trim(device, spaces) AS device,
        trim(location, spaces) AS location,
        CASE WHEN trim(event_type, spaces) = 'purchase' AND isfinite(amount) THEN amount END AS amount,
        folder_day, object_key, line_no
    FROM parsed_lines WHERE outcome = 'kept' AND folder_day IS NOT NULL
),

letters_read AS (
    SELECT letter_id, letter_body, make_timestamp(epoch_us(appended_at)) AS appended_at, fields, spaces,
        CASE WHEN json_type(fields['events']) = 'ARRAY' THEN 'consumer'
            WHEN json_type(fields['failed_events']) = 'ARRAY' THEN 'producer' ELSE 'unreadable' END AS side
    FROM dead_letters JOIN documents_read ON letter_body IS NOT DISTINCT FROM body
),
letter_lists AS (
    SELECT *, 'consumer' AS list_side, json_extract(fields['events'], '$[*]') AS elements FROM letters_read
    UNION ALL SELECT *, 'producer', json_extract(fields['failed_events'], '$[*]') FROM letters_read
),
letter_elements AS (
    SELECT letter_id, side, list_side, element_no, json_type(element) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        list_reverse(json_keys(element)) AS names, list_reverse(json_extract(element, '$.*')) AS contents,
        contents[list_position(names, 'event_id')] AS sent_id,
        CASE WHEN json_type(sent_id) = 'VARCHAR' THEN nullif(trim(sent_id ->> '$', spaces), '') END AS match_id,
        contents[list_position(names, 'timestamp')] ->> '$' AS event_time
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no FROM letter_lists)
)
