SELECT 'run' AS branch, run_id AS source_id, requested_at AS happened_at, dag_id, dt,
       NULL AS task_id, NULL AS state, NULL AS value_key
FROM dag_runs
UNION ALL SELECT 'attempt', attempt_id, logged_at, dag_id, dt, task_id, state, NULL FROM task_instances
UNION ALL SELECT 'push', push_id, pushed_at, dag_id, dt, task_id, NULL, value_key FROM passed_values
UNION ALL SELECT 'wait', wait_id, started_at, dag_id, dt, task_id, NULL, NULL FROM sensor_waits
