WITH files AS (
    SELECT * FROM stored_objects
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at DESC, object_id DESC) = 1
), texts AS (
    SELECT bucket, object_key, try(decode(content)) AS body FROM files WHERE ends_with(object_key, '.json')
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM texts
), documents AS (
    SELECT *, doc ->> 'base' AS base, TRY_CAST(doc ->> 'date' AS DATE) AS rate_date,
           json_keys(doc, '$.rates') AS currencies,
           [TRY_CAST(CAST(r AS VARCHAR) AS DECIMAL(18, 6)) FOR r IN json_extract(doc, '$.rates.*')] AS rates
    FROM parsed
    WHERE json_type(doc, '$.base') = 'VARCHAR' AND json_type(doc, '$.rates') = 'OBJECT'
      AND regexp_full_match(doc ->> 'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(rate_date) >= 1
      AND list_count(rates) = len([t FOR t IN json_type(doc, '$.rates.*') IF t <> 'NULL'])
)
SELECT bucket, object_key, doc IS NOT NULL AS valid, base, rate_date,
       CAST(list_count(rates) AS INTEGER) AS n_rates, list_max(rates) AS max_rate
FROM texts LEFT JOIN documents USING (bucket, object_key)
