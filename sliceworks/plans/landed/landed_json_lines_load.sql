WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
), lines AS (
    SELECT bucket, object_key, unnest(string_split(try(decode(content)), chr(10))) AS line
    FROM files
    WHERE ends_with(object_key, '.jsonl')
), parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS doc FROM lines
), trainees AS (
    SELECT *, doc ->> 'name' AS name, doc ->> 'location' AS location, TRY_CAST(doc ->> 'age' AS INTEGER) AS age,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
               AND coalesce(json_type(doc, '$.location'), 'NULL') IN ('VARCHAR', 'NULL')
               AND ((doc ->> 'age') IS NULL OR json_type(doc, '$.age') LIKE '%BIGINT' AND age IS NOT NULL) AS valid
    FROM parsed
)
SELECT bucket, object_key, name, location, age FROM trainees WHERE valid
