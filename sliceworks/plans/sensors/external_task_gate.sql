WITH ledger AS (
    SELECT DISTINCT dt, dag_id FROM dag_runs WHERE dt IS NOT NULL AND dag_id IS NOT NULL
), latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
)
SELECT r.dag_id, r.dt, count(*) AS n_sensors, count(*) FILTER (a.state = 'success') AS n_met,
       n_met = n_sensors AS ready
FROM ledger r
JOIN dag_tasks t ON t.dag_id = r.dag_id AND t.waits_for.dag_id IS NOT NULL
LEFT JOIN latest a ON a.dag_id = t.waits_for.dag_id AND a.task_id = t.waits_for.task_id AND a.dt = r.dt
GROUP BY r.dag_id, r.dt
