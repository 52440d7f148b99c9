WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
)
SELECT bucket, object_key, octet_length(content) AS size_bytes,
       starts_with(object_key, 'incoming/') AND ends_with(object_key, '.csv') AS is_match
FROM files
WHERE size_bytes > 0
