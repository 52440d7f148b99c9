WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
), pointers AS (
    SELECT dag_id, dt, nullif(regexp_extract(pushed_value, '(?s)^s3://([^/]+)/(.+)$', 1), '') AS bucket,
           nullif(regexp_extract(pushed_value, '(?s)^s3://([^/]+)/(.+)$', 2), '') AS object_key
    FROM passed_values
    WHERE value_key = 'data_uri'
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt ORDER BY pushed_at DESC, push_id DESC) = 1
)
SELECT dag_id, dt,
       CASE WHEN bucket IS NULL THEN 'bad_uri' WHEN content IS NULL THEN 'missing' ELSE 'downloaded' END AS status,
       bucket, object_key, octet_length(content) AS size_bytes, md5(content) AS md5
FROM pointers LEFT JOIN files USING (bucket, object_key)
