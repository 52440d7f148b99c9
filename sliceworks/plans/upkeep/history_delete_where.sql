SELECT DISTINCT attempt_id, dag_id, dt, task_id, state
FROM task_instances
WHERE state IS DISTINCT FROM 'skipped' AND dt >= '2024-02-08'
