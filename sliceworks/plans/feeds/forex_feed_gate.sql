WITH checks AS (
    SELECT dag_id, dt,
           bool_or(kind = 'http' AND EXISTS (
               SELECT 1 FROM feed_responses r
               WHERE r.wait_id = w.wait_id AND status BETWEEN 200 AND 299 AND contains(body, 'rates')
                 AND polled_at BETWEEN started_at AND started_at + INTERVAL 600 SECOND)) AS feed_ok,
           bool_or(kind = 'file' AND EXISTS (
               SELECT 1 FROM stored_objects o
               WHERE o.bucket = w.bucket AND o.object_key = w.object_key
                 AND landed_at <= started_at + INTERVAL 600 SECOND)) AS file_ok
    FROM sensor_waits w
    WHERE kind IN ('http', 'file')
    GROUP BY dag_id, dt
)
SELECT *, feed_ok AND file_ok AS ready FROM checks
