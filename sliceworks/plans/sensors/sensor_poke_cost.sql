WITH waits AS (
    SELECT *, if(poke_interval_s > 0, poke_interval_s, 60) AS interval_s,
           started_at + to_seconds(coalesce(timeout_s, CASE kind WHEN 'http' THEN 500 WHEN 'file' THEN 600 ELSE 30 END))
               AS deadline
    FROM sensor_waits
    WHERE kind IN ('http', 'file', 'object')
), answers AS (
    SELECT wait_id, polled_at AS ready_at
    FROM waits JOIN feed_responses USING (wait_id)
    WHERE kind = 'http' AND status BETWEEN 200 AND 299 AND contains(body, 'rates')
      AND polled_at BETWEEN started_at AND deadline
    UNION ALL
    SELECT wait_id, greatest(landed_at, started_at)
    FROM waits JOIN stored_objects USING (bucket, object_key)
    WHERE kind <> 'http' AND (landed_at < started_at OR landed_at <= deadline)
), spans AS (
    SELECT *, greatest(epoch_us(coalesce(ready_at, deadline)) - epoch_us(started_at), 0) AS waited_us
    FROM waits LEFT JOIN (SELECT wait_id, min(ready_at) AS ready_at FROM answers GROUP BY ALL) USING (wait_id)
)
SELECT dag_id, task_id, kind, count(*) AS n_waits, count(*) - count(ready_at) AS n_timed_out,
       CAST(sum(waited_us // 1000000 // interval_s + 1) AS BIGINT) AS n_pokes, sum(waited_us) / 1e6 AS waited_s
FROM spans
GROUP BY ALL
