WITH polls AS (
    SELECT DISTINCT wait_id, response_id, polled_at, status BETWEEN 200 AND 299 AND contains(body, 'rates') AS passes
    FROM feed_responses
)
SELECT w.wait_id, if(bool_or(passes), 'success', 'timed_out') AS outcome,
       first(response_id ORDER BY polled_at, response_id) FILTER (passes) AS response_id,
       min(polled_at) FILTER (passes) AS passed_at, count(polled_at) AS n_polls
FROM sensor_waits w
LEFT JOIN polls p ON p.wait_id = w.wait_id
                 AND polled_at BETWEEN started_at AND started_at + to_seconds(coalesce(timeout_s, 500))
WHERE kind = 'http'
GROUP BY w.wait_id
