SELECT r.run_id, t.task_id,
       min(greatest(r.requested_at, a.logged_at)) FILTER (a.attempt_id IS NOT NULL) AS released_at,
       count(a.attempt_id) = 0 AS timed_out
FROM dag_runs r
JOIN dag_tasks t ON t.dag_id = r.dag_id AND t.waits_for.dag_id IS NOT NULL
LEFT JOIN task_instances a ON a.dag_id = t.waits_for.dag_id AND a.task_id = t.waits_for.task_id AND a.dt = r.dt
                          AND a.state = 'success' AND a.logged_at <= r.requested_at + INTERVAL 3600 SECOND
WHERE r.dt IS NOT NULL
GROUP BY r.run_id, t.task_id
