SELECT event_id, event_type, user_id, event_time, device, location, if(isfinite(amount), amount, NULL) AS amount
FROM outbox
