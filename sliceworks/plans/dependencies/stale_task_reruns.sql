WITH RECURSIVE done AS (
    SELECT dag_id, dt, task_id, start_ts
    FROM task_instances JOIN dag_tasks USING (dag_id, task_id)
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
        AND state = 'success'
), inputs AS (
    SELECT dag_id, task_id, dag_id AS input_dag_id, unnest(upstream_task_ids) AS input_task_id FROM dag_tasks
    UNION
    SELECT dag_id, task_id, waits_for.dag_id, waits_for.task_id FROM dag_tasks
), links AS (
    SELECT i.*, own.dt, other.start_ts > own.start_ts AS is_newer
    FROM inputs i
    JOIN done own USING (dag_id, task_id)
    JOIN done other ON other.dag_id = input_dag_id AND other.task_id = input_task_id AND other.dt = own.dt
), stale(dag_id, dt, task_id, hops) USING KEY (dag_id, dt, task_id) AS (
    SELECT DISTINCT dag_id, dt, task_id, 0 FROM links WHERE is_newer
    UNION ALL
    SELECT DISTINCT l.dag_id, l.dt, l.task_id, s.hops + 1
    FROM stale s
    JOIN links l ON l.input_dag_id = s.dag_id AND l.input_task_id = s.task_id AND l.dt = s.dt
    ANTI JOIN recurring.stale seen ON seen.dag_id = l.dag_id AND seen.dt = l.dt AND seen.task_id = l.task_id
)
FROM stale
