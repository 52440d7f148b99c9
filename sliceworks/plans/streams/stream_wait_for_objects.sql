WITH waits AS (
    SELECT *, started_at + to_seconds(coalesce(timeout_s, if(kind = 'file', 600, 30))) AS deadline
    FROM sensor_waits
    WHERE kind IN ('file', 'object')
)
SELECT wait_id, count(object_id) AS n_arrivals, min(landed_at) AS first_arrival, n_arrivals = 0 AS timed_out
FROM waits w
LEFT JOIN stored_objects o ON o.bucket = w.bucket AND o.object_key = w.object_key
                          AND landed_at BETWEEN started_at AND deadline
GROUP BY wait_id
