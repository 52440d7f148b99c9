WITH latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), runs AS (
    SELECT dag_id, dt, count(*) AS n_tasks, count(*) FILTER (state = 'success') AS n_success,
           count(*) FILTER (state = 'failed') AS n_failed, count(*) FILTER (state = 'skipped') AS n_skipped,
           n_tasks - n_success - n_failed - n_skipped AS n_unfinished,
           CASE WHEN n_unfinished > 0 THEN 'running' WHEN n_failed > 0 THEN 'failed' ELSE 'success' END AS status
    FROM latest
    GROUP BY dag_id, dt
), spans AS (
    SELECT dag_id, dt, min(start_ts) AS first_start, max(end_ts) AS last_end FROM task_instances GROUP BY ALL
)
SELECT * FROM runs JOIN spans USING (dag_id, dt)
