WITH objects AS (
    SELECT bucket, object_key, 's3://' || bucket || '/' || object_key AS uri, count(*) AS n_writes
    FROM stored_objects
    GROUP BY ALL
)
SELECT bucket, object_key, uri, n_writes, count(push_id) AS n_pointers, max(pushed_at) AS last_pushed_at
FROM objects LEFT JOIN passed_values ON value_key = 'data_uri' AND pushed_value = uri
GROUP BY ALL
