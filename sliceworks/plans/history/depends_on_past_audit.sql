WITH latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), runs AS (
    SELECT dag_id, dt, (SELECT max(dt) FROM task_instances p WHERE p.dag_id = r.dag_id AND p.dt < r.dt) AS prev_dt
    FROM (SELECT DISTINCT dag_id, dt FROM task_instances JOIN dags USING (dag_id) WHERE depends_on_past) r
)
SELECT a.dag_id, a.dt, a.task_id, r.prev_dt, p.state AS prev_state,
       r.prev_dt IS NULL OR coalesce(p.state IN ('success', 'skipped'), false) AS allowed
FROM latest a
JOIN runs r ON r.dag_id = a.dag_id AND r.dt = a.dt
LEFT JOIN latest p ON p.dag_id = a.dag_id AND p.dt = r.prev_dt AND p.task_id = a.task_id
