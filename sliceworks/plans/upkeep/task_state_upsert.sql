WITH latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
)
SELECT dag_id, dt, task_id, attempt_id, try_number, state, end_ts FROM latest
