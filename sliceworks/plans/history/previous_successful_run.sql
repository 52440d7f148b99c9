WITH latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), runs AS (
    SELECT dag_id, dt, count(*) AS n_tasks, count(*) FILTER (state = 'failed') AS n_failed,
           CASE WHEN count(*) FILTER (state IN ('success', 'failed', 'skipped')) < count(*) THEN 'running'
                WHEN count(*) FILTER (state = 'failed') > 0 THEN 'failed' ELSE 'success' END AS status
    FROM latest
    GROUP BY dag_id, dt
)
SELECT dag_id, dt, status,
       (SELECT max(dt) FROM runs p WHERE p.dag_id = r.dag_id AND p.dt < r.dt AND p.status = 'success')
           AS prev_success_dt
FROM runs r
