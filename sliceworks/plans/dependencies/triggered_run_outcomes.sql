WITH latest AS (
    SELECT dag_id, dt, task_id, state
    FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), runs AS (
    SELECT dag_id, dt,
           CASE WHEN bool_or(state IS NULL OR state NOT IN ('success', 'failed', 'skipped')) THEN 'running'
                WHEN bool_or(state = 'failed') THEN 'failed'
                ELSE 'success' END AS status
    FROM latest
    GROUP BY ALL
)
SELECT l.dag_id, l.dt, l.task_id, t.trigger_dag_id AS target_dag_id, r.status AS target_status,
       CASE r.status WHEN 'success' THEN 'completed' WHEN 'failed' THEN 'failed' WHEN 'running' THEN 'waiting'
            ELSE 'never_started' END AS outcome
FROM latest l
JOIN dag_tasks t ON t.dag_id = l.dag_id AND t.task_id = l.task_id
LEFT JOIN runs r ON r.dag_id = t.trigger_dag_id AND r.dt = l.dt
WHERE l.state = 'success' AND t.trigger_dag_id IS NOT NULL
