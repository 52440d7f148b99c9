WITH attempts AS (
    SELECT DISTINCT *, CASE WHEN end_ts >= start_ts THEN epoch_us(end_ts) - epoch_us(start_ts) END AS duration
    FROM task_instances
)
SELECT CASE grouping(a.dag_id, a.task_id) WHEN 0 THEN 'task' WHEN 1 THEN 'dag' ELSE 'all' END AS level,
       coalesce(a.dag_id, '*') AS dag_id, coalesce(a.task_id, '*') AS task_id,
       count(*) AS n_attempts, count(*) FILTER (try_number > 1) AS n_retries,
       count(*) FILTER (state IN ('failed', 'up_for_retry')) AS n_failures,
       sum(duration) / count(duration) / 1e6 AS avg_duration_s, max(duration) / 1e6 AS max_duration_s,
       sum(epoch_us(end_ts) - epoch_us(dt)) / count(end_ts) / 1e6 AS avg_landing_s
FROM attempts a
GROUP BY ROLLUP (a.dag_id, a.task_id)
