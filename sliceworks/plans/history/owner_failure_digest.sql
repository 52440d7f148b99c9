WITH failures AS (
    SELECT DISTINCT a.*, coalesce(d.owner, 'unowned') AS owner
    FROM task_instances a
    LEFT JOIN dags d USING (dag_id)
    WHERE state IN ('failed', 'up_for_retry')
)
SELECT owner, dt, count(DISTINCT dag_id) AS n_workflows,
       count(*) FILTER (state = 'failed') AS n_failed,
       count(*) FILTER (state = 'up_for_retry') AS n_retried,
       last(dag_id ORDER BY logged_at, attempt_id) AS last_dag_id,
       last(task_id ORDER BY logged_at, attempt_id) AS last_task_id,
       last(message ORDER BY logged_at, attempt_id) AS last_message
FROM failures
GROUP BY ALL
