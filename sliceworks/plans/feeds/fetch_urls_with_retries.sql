WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY wait_id ORDER BY polled_at, response_id) AS try_no
    FROM (SELECT DISTINCT * FROM feed_responses)
), possible_tries AS (
    SELECT wait_id, url, unnest([1, 2, 3, 4, 5, 6]) AS try_no FROM sensor_waits WHERE kind = 'http' AND url IS NOT NULL
)
SELECT wait_id, t.url, CAST(try_no AS INTEGER) AS tries, status, body,
       if(response_id IS NULL, 'no answer', error) AS error
FROM possible_tries t LEFT JOIN answers USING (wait_id, try_no)
WHERE status BETWEEN 200 AND 299 OR try_no = 6
QUALIFY try_no = min(try_no) OVER (PARTITION BY wait_id)
