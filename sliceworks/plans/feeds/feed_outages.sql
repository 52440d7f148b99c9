WITH polls AS (
    SELECT DISTINCT url, polled_at, response_id,
           coalesce(status BETWEEN 200 AND 299 AND contains(body, 'rates'), false) AS passes
    FROM feed_responses
), numbered AS (
    SELECT *, count(*) FILTER (passes) OVER in_order AS stretch, lead(polled_at) OVER in_order AS next_at
    FROM polls
    WINDOW in_order AS (PARTITION BY url ORDER BY polled_at, response_id)
)
SELECT first(response_id ORDER BY polled_at, response_id) AS first_response_id, url,
       min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS n_failed_polls,
       last(next_at ORDER BY polled_at, response_id) AS recovered_at
FROM numbered
WHERE NOT passes
GROUP BY url, stretch
