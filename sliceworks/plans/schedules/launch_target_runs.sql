WITH initial AS (
    SELECT dag_id, dt, conf, true AS existed FROM dag_runs
    WHERE dag_id IS NOT NULL AND dt IS NOT NULL AND run_type IS DISTINCT FROM 'triggered'
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt ORDER BY requested_at DESC, run_id DESC) = 1
), launches AS (
    SELECT target_dag_id AS dag_id, coalesce(target_dt, l.dt) AS dt, launch_id, conf AS launch_conf,
           coalesce(reset_run, false) AS resets,
           row_number() OVER (PARTITION BY target_dag_id, coalesce(target_dt, l.dt) ORDER BY launched_at, launch_id)
               AS place
    FROM run_launches l
    WHERE target_dag_id IN (SELECT dag_id FROM dags)
), judged AS (
    SELECT *, existed IS NULL AND place = 1 AS creates FROM initial FULL JOIN launches USING (dag_id, dt)
)
SELECT dag_id, dt,
       if(bool_or(creates OR resets), last(launch_conf ORDER BY place) FILTER (creates OR resets), max(conf)) AS conf,
       last(launch_id ORDER BY place) FILTER (creates OR resets) AS launch_id,
       bool_or(creates) AS created,
       count(*) FILTER (NOT creates AND resets) AS n_resets,
       count(*) FILTER (NOT creates AND NOT resets) AS n_refused
FROM judged
GROUP BY dag_id, dt
