WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
)
SELECT bucket, object_key, count(*) AS n_waits, count(object_id) > 0 AS present,
       max(octet_length(content)) AS size_bytes
FROM sensor_waits LEFT JOIN files USING (bucket, object_key)
WHERE bucket IS NOT NULL AND object_key IS NOT NULL
GROUP BY bucket, object_key
