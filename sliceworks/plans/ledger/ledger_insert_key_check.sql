SELECT run_id, dt, dag_id,
       CASE WHEN dt IS NULL OR dag_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY dt, dag_id) > 1 THEN 'repeated_in_batch'
            WHEN EXISTS (SELECT 1 FROM dag_runs s
                         WHERE s.requested_at < '2024-03-01' AND s.dt = r.dt AND s.dag_id = r.dag_id)
                THEN 'already_stored'
            ELSE 'inserted' END AS outcome
FROM dag_runs r
WHERE requested_at >= '2024-03-01'
