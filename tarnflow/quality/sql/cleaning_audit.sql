SELECT folder_day, count(*) AS lines,
    count(*) FILTER (outcome = 'blank') AS blank, count(*) FILTER (outcome = 'unparsed') AS unparsed,
    count(*) FILTER (outcome = 'bad_amount') AS bad_amount,
    count(*) FILTER (outcome = 'missing_required') AS missing_required, count(*) FILTER (outcome = 'kept') AS kept,
    count(*) FILTER (outcome = 'kept' AND list_bool_or(
        [trim(sent, spaces) <> sent FOR sent IN [event_id, event_type, user_id, device, location]])) AS trimmed,
    count(*) FILTER (outcome = 'kept' AND instant IS NULL) AS null_times,
    count(*) FILTER (outcome = 'kept' AND amount IS NOT NULL AND trim(event_type, spaces) <> 'purchase')
        AS amounts_cleared
FROM parsed_lines WHERE folder_day IS NOT NULL GROUP BY folder_day
