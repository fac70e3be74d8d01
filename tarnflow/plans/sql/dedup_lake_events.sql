SELECT *, if(event_id = '', 1, count(*) OVER (PARTITION BY event_id)) AS copies FROM lake
QUALIFY event_id = '' OR row_number() OVER (
    PARTITION BY event_id ORDER BY folder_day, event_timestamp NULLS LAST, event_type, user_id NULLS LAST,
        device NULLS LAST, location NULLS LAST, amount NULLS LAST) = 1
