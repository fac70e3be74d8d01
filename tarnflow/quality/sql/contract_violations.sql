WITH judged AS (
    SELECT folder_day, unnest([
        ('event_id', regexp_full_match(event_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')),
        ('event_type', event_type IN ('click', 'login', 'logout', 'purchase')),
        ('user_id', regexp_full_match(user_id, 'user_[0-9]+')),
        ('event_timestamp', event_timestamp IS NOT NULL),
        ('device', device IN ('mobile', 'desktop', 'tablet')),
        ('location', location IN ('USA', 'Canada', 'UK', 'Germany', 'France', 'India', 'China', 'Brazil', 'Australia')),
        ('amount_range', amount IS NULL OR amount BETWEEN 10 AND 500),
        ('amount_presence', (amount IS NOT NULL) = (event_type = 'purchase'))]) AS verdict
    FROM lake
)
SELECT folder_day, verdict[1] AS rule_name, count(*) AS checked, count(*) FILTER (verdict[2] IS NOT TRUE) AS violations
FROM judged GROUP BY ALL
