WITH requests AS (
    SELECT dag_id, dt, count(*) AS n FROM dag_runs WHERE dag_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
), attempts AS (
    SELECT dag_id, dt, count(DISTINCT attempt_id) AS n FROM task_instances GROUP BY ALL
)
SELECT dag_id, dt,
       CASE WHEN d.retired IS NULL THEN 'unknown_dag' WHEN r.n IS NULL THEN 'not_recorded'
            WHEN a.n IS NULL THEN 'never_started' WHEN r.n > 1 THEN 'requested_again' END AS finding,
       coalesce(r.n, 0) AS n_requests, coalesce(a.n, 0) AS n_attempts
FROM requests r FULL JOIN attempts a USING (dag_id, dt) LEFT JOIN dags d USING (dag_id)
WHERE finding IS NOT NULL
