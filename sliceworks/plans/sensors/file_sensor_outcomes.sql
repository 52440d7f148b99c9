WITH waits AS (
    SELECT *, started_at + to_seconds(coalesce(timeout_s, if(kind = 'file', 600, 30))) AS deadline
    FROM sensor_waits
    WHERE kind IN ('file', 'object')
)
SELECT wait_id,
       CASE WHEN bool_or(landed_at < started_at) THEN 'already_there'
            WHEN bool_or(landed_at BETWEEN started_at AND deadline) THEN 'arrived'
            WHEN count(landed_at) > 0 THEN 'late' ELSE 'missing' END AS outcome,
       min(landed_at) FILTER (landed_at BETWEEN started_at AND deadline) AS arrived_at
FROM waits LEFT JOIN stored_objects USING (bucket, object_key)
GROUP BY wait_id
