WITH files AS (
    SELECT *, bucket || '/' || object_key AS name FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
)
SELECT bucket, object_key, 'hdfs://lake/' || name AS new_uri, octet_length(content) AS size_bytes,
       md5(content) AS md5, false AS source_left,
       (
           SELECT count(*) FROM passed_values
           WHERE value_key = 'data_uri' AND pushed_value IN ('s3://' || name, 'hdfs://lake/' || name)
       ) AS n_pointers
FROM files
