WITH counted AS (FROM samples WHERE succeeded AND event_no IS NOT NULL),
sends AS (SELECT DISTINCT run_id, event_no, true AS was_sent FROM counted WHERE worker_role = 'producer'),
receipts AS (
    SELECT run_id, worker_id, event_no, was_sent
    FROM counted LEFT JOIN sends USING (run_id, event_no) WHERE worker_role = 'consumer'
), runs AS (
    SELECT run_id, count(DISTINCT event_no) AS n_sent, count(*) FILTER (worker_id IS NULL) AS n_unseen
    FROM sends LEFT JOIN receipts USING (run_id, event_no) GROUP BY run_id
)
SELECT run_id, worker_id, coalesce(max(n_sent), 0) AS sent, count(DISTINCT event_no) FILTER (was_sent) AS received,
    sent - received AS lost, count(DISTINCT event_no) - received AS unexpected,
    count(event_no) - count(DISTINCT event_no) AS duplicates, coalesce(max(n_unseen), 0) AS lost_by_all
FROM (SELECT DISTINCT run_id, worker_id FROM samples WHERE worker_role = 'consumer')
    LEFT JOIN receipts USING (run_id, worker_id) LEFT JOIN runs USING (run_id)
GROUP BY run_id, worker_id
