SELECT outbox_id, topic, event_id, queued_at FROM outbox
WHERE event_id <> '' AND NOT EXISTS (
    FROM acks WHERE acks.topic = outbox.topic AND acks.event_id = outbox.event_id
        AND acked_at BETWEEN queued_at AND queued_at + INTERVAL 30 SECOND)
