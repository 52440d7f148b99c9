WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
), texts AS (
    SELECT bucket, object_key, regexp_split_to_array(try(decode(content)), '\r\n|\r|\n') AS pieces
    FROM files
    WHERE ends_with(object_key, '.txt')
), lines AS (
    SELECT bucket, object_key, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line, len(pieces) AS n
    FROM texts
)
SELECT bucket, object_key, line_no, line FROM lines WHERE line_no < n OR line <> ''
