SELECT topic, partition_id, msg_offset, event_id, event_type, user_id, event_time, device, location, amount, bad_amount
FROM decoded WHERE is_object
