SELECT run_id, dag_id, dt, run_type
FROM dag_runs
WHERE dag_id IS NOT NULL AND dt <= '2024-03-31'
QUALIFY dt = max(dt) OVER (PARTITION BY dag_id)
