WITH successes AS (
    SELECT * FROM feed_responses WHERE status BETWEEN 200 AND 299
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM successes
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
), winners AS (
    SELECT * FROM quotes
    WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, base, currency, rate_date
                               ORDER BY polled_at DESC, response_id DESC) = 1
), days AS (
    SELECT url, base, currency,
           CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM winners
    GROUP BY url, base, currency
)
SELECT d.url, d.base, d.currency, d.day, w.rate, w.rate_date AS quoted_on
FROM days d
ASOF JOIN winners w ON w.url = d.url AND w.base = d.base AND w.currency = d.currency AND d.day >= w.rate_date
