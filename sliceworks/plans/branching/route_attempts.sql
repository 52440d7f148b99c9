WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
)
SELECT attempt_id, dag_id, dt,
       CASE WHEN state = 'failed' THEN 'alert'
            WHEN epoch_us(end_ts) - epoch_us(start_ts) > 3600000000 THEN 'slow'
            WHEN state = 'up_for_retry' OR try_number > 1 THEN 'retry'
            ELSE 'archive' END AS route
FROM attempts
