WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
)
SELECT dt, dag_id, count(*) AS n_attempts, count(DISTINCT task_id) AS n_tasks,
       count(*) FILTER (state IN ('failed', 'up_for_retry')) AS n_failed
FROM attempts
WHERE logged_at < dt + INTERVAL 48 HOUR OR dt BETWEEN '2024-02-25' AND '2024-03-05'
GROUP BY dt, dag_id
