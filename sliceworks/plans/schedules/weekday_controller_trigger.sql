WITH ledger AS (
    SELECT DISTINCT dt, dag_id FROM dag_runs WHERE dt IS NOT NULL AND dag_id IS NOT NULL
)
SELECT t.trigger_dag_id AS target_dag_id, done.dt, count(DISTINCT done.dag_id) AS n_controllers,
       if(count(built.dag_id) > 0, 'skip', 'create') AS action
FROM ledger done
JOIN dag_tasks t ON t.dag_id = done.dag_id
LEFT JOIN ledger built ON built.dag_id = t.trigger_dag_id AND built.dt = done.dt
WHERE t.trigger_dag_id IS NOT NULL AND isodow(done.dt) <= 5
GROUP BY t.trigger_dag_id, done.dt
