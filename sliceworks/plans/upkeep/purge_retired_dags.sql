WITH history AS (
    SELECT 'dag_runs' AS table_name, dag_id, dt FROM dag_runs
    UNION ALL SELECT 'task_instances', dag_id, dt FROM task_instances
    UNION ALL SELECT 'passed_values', dag_id, dt FROM passed_values
)
SELECT table_name, coalesce(strftime(dt, '%Y-%m-%d'), 'none') AS ds, count(*) AS rows_before,
       count(*) FILTER (retired IS NOT TRUE) AS rows_after
FROM history LEFT JOIN dags USING (dag_id)
GROUP BY table_name, ds
