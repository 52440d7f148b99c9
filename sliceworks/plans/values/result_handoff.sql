SELECT DISTINCT attempt_id, dag_id, dt, task_id, state, message
FROM task_instances
WHERE state IN ('failed', 'up_for_retry')
