WITH objects AS (
    SELECT 'raw_' || store_name AS area, object_key, size_bytes, modified_at FROM raw_objects
    UNION ALL SELECT 'processed', object_key, size_bytes, modified_at FROM processed_objects
), filed AS (
    SELECT *, if(named.y = '', 'unfiled', named.y || '-' || named.m) AS month_name
    FROM (SELECT *, regexp_extract(object_key, '/year=(\d{4})/month=(\d\d)/', ['y', 'm']) AS named FROM objects)
)
SELECT area, coalesce(month_name, 'all') AS folder_month, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    max(size_bytes) AS largest_bytes, count(*) FILTER (size_bytes < 4096) AS small_files,
    make_timestamp(epoch_us(max(modified_at))) AS last_modified
FROM filed GROUP BY area, ROLLUP (month_name)
