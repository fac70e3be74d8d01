SELECT object_key, if(folder_day IS NULL, 'skipped', 'ok') AS status, folder_day,
    strftime(folder_day, 'data/processed/events/year=%Y/month=%m/day=%d/events.parquet') AS target_key, batch_id,
    if(folder_day IS NULL, NULL, row_number() OVER (PARTITION BY folder_day ORDER BY object_key)) AS file_no, size_bytes
FROM listed WHERE store_name = 'local' AND object_key LIKE 'data/raw/events/%.jsonl'
