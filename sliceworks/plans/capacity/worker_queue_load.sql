WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
), pieces AS (
    SELECT hostname, coalesce(queue, 'default') AS queue, start_ts, end_ts,
           CASE WHEN start_ts >= queued_at THEN epoch_us(start_ts) - epoch_us(queued_at) END AS wait_us,
           unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM attempts
    WHERE hostname IS NOT NULL AND end_ts > start_ts
)
SELECT hostname, queue, hour_start,
       sum(epoch_us(least(end_ts, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(start_ts, hour_start))) / 1e6
           AS busy_s,
       count(*) FILTER (start_ts >= hour_start) AS n_started,
       avg(CAST(wait_us AS DOUBLE)) FILTER (start_ts >= hour_start) / 1e6 AS avg_wait_s
FROM pieces
GROUP BY hostname, queue, hour_start
