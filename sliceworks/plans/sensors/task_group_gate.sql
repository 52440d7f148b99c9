WITH ledger AS (
    SELECT DISTINCT dt, dag_id FROM dag_runs WHERE dt IS NOT NULL AND dag_id IS NOT NULL
), latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
)
SELECT s.dag_id, r.dt, s.task_id, count(m.task_id) AS n_members,
       count(*) FILTER (state = 'success') AS n_success, count(*) FILTER (state = 'failed') AS n_failed,
       n_members > 0 AND n_success = n_members AS ready, if(ready, max(logged_at), NULL) AS ready_at
FROM task_settings s
JOIN ledger r USING (dag_id)
LEFT JOIN task_settings m
    ON m.dag_id = s.waits_for_group.dag_id AND m.task_group = s.waits_for_group.task_group
    AND m.task_id = coalesce(s.waits_for_group.task_id, m.task_id)
LEFT JOIN latest a ON a.dag_id = m.dag_id AND a.task_id = m.task_id AND a.dt = r.dt
WHERE s.waits_for_group.dag_id IS NOT NULL
GROUP BY s.dag_id, r.dt, s.task_id
