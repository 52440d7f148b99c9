WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM topic_messages
), trainees AS (
    SELECT *, doc ->> 'name' AS name, doc ->> 'location' AS location, TRY_CAST(doc ->> 'age' AS INTEGER) AS age,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
               AND coalesce(json_type(doc, '$.location'), 'NULL') IN ('VARCHAR', 'NULL')
               AND ((doc ->> 'age') IS NULL OR json_type(doc, '$.age') LIKE '%BIGINT' AND age IS NOT NULL) AS valid
    FROM parsed
)
SELECT message_key, message_id, name, location, age
FROM trainees
WHERE message_key IS NOT NULL AND (payload IS NULL OR valid)
QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY sent_at DESC, message_id DESC) = 1
    AND payload IS NOT NULL
