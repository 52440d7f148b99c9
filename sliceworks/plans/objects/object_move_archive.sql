WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
)
SELECT bucket, object_key, if(landed_at < '2024-03-01', 'archive', 'live') AS place,
       octet_length(content) AS size_bytes, md5(content) AS md5
FROM files
