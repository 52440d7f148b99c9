WITH counting AS (
    SELECT * FROM feed_responses
    WHERE status BETWEEN 200 AND 299 AND contains(body, 'rates') AND wait_id IN (
        SELECT w.wait_id
        FROM sensor_waits w
        JOIN sensor_waits f ON f.dag_id = w.dag_id AND f.dt = w.dt AND f.kind = 'file'
        JOIN stored_objects o ON o.bucket = f.bucket AND o.object_key = f.object_key)
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM counting
), documents AS (
    SELECT *, doc ->> 'base' AS base, TRY_CAST(doc ->> 'date' AS DATE) AS rate_date,
           json_keys(doc, '$.rates') AS currencies,
           [TRY_CAST(CAST(r AS VARCHAR) AS DECIMAL(18, 6)) FOR r IN json_extract(doc, '$.rates.*')] AS rates
    FROM parsed
    WHERE json_type(doc, '$.base') = 'VARCHAR' AND json_type(doc, '$.rates') = 'OBJECT'
      AND regexp_full_match(doc ->> 'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(rate_date) >= 1
      AND list_count(rates) = len([t FOR t IN json_type(doc, '$.rates.*') IF t <> 'NULL'])
), quotes AS (
    SELECT url, base, rate_date, polled_at, response_id, unnest(currencies) AS currency, unnest(rates) AS rate
    FROM documents
)
SELECT url, rate_date, base, currency, rate, response_id
FROM quotes
WHERE rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url, rate_date, base, currency
                           ORDER BY polled_at DESC, response_id DESC) = 1
