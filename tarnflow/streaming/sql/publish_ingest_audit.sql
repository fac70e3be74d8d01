WITH sends AS (
    SELECT audit_no, topic, audit_no = 2 OR queued_at < TIMESTAMP '2026-01-02' AS is_read,
        nullif(trim(event_id, (FROM white_space)), '') AS match_id,
        coalesce(
            regexp_full_match(event_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            AND event_time >= '0001' AND try_cast(event_time[:10] AS DATE) IS NOT NULL, false) AS is_timed
    FROM outbox, (VALUES (1), (2)) audits(audit_no)
), traced AS (
    SELECT *, bool_or(is_read AND is_timed) OVER same_id AS stored, bool_and(is_read) OVER same_id AS all_read
    FROM sends WINDOW same_id AS (PARTITION BY audit_no, match_id)
)
SELECT audit_no, topic, count(*) AS acked, count(*) FILTER (is_read) AS committed, count(*) FILTER (NOT is_read) AS lag,
    count(*) FILTER (is_read AND NOT is_timed) AS quarantined,
    count(DISTINCT match_id) FILTER (NOT stored AND all_read) AS lost,
    count(DISTINCT match_id) FILTER (NOT stored AND NOT all_read) AS waiting
FROM traced GROUP BY audit_no, topic
