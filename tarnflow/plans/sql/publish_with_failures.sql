WITH batches AS (
    SELECT topic, batch_no, min(outbox_id) AS first_outbox_id, count(*) AS events,
        bool_or(queued_at >= TIMESTAMP '2026-01-01 14:00:00' AND queued_at < TIMESTAMP '2026-01-01 19:00:00') AS refused
    FROM (SELECT *, (row_number() OVER (PARTITION BY topic ORDER BY outbox_id) + 99) // 100 AS batch_no FROM outbox)
    GROUP BY ALL
)
SELECT * EXCLUDE (refused), if(refused, 3, 1) AS tries, if(refused, 'dead_lettered', 'sent') AS status FROM batches
