WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
), rewritten AS (
    -- The cast writes other bytes as upper-case escapes, which cannot be part of a match.
    SELECT *, CAST(replace(CAST(content AS VARCHAR), 'age', 'age+5') AS BLOB) AS output
    FROM files
    WHERE ends_with(object_key, '.txt')
)
SELECT bucket, object_key, (octet_length(output) - octet_length(content)) // 2 AS n_replaced,
       octet_length(output) AS size_bytes, md5(output) AS md5
FROM rewritten
