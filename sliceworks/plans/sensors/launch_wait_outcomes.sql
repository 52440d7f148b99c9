WITH tasks AS (
    SELECT dag_id, dt, last(state ORDER BY try_number, attempt_id) AS state, max(end_ts) AS end_ts
    FROM task_instances
    GROUP BY dag_id, dt, task_id
), runs AS (
    SELECT dag_id, dt, max(end_ts) AS last_end,
           CASE WHEN bool_or(coalesce(state NOT IN ('success', 'failed', 'skipped'), true)) THEN 'running'
                WHEN bool_or(state = 'failed') THEN 'failed'
                ELSE 'success' END AS status
    FROM tasks
    GROUP BY dag_id, dt
)
SELECT launch_id, target_dag_id AS dag_id, coalesce(target_dt, l.dt) AS dt, status,
       CASE WHEN status IS NULL THEN 'never_started'
            WHEN list_contains(coalesce(failed_states, ['failed']), status) THEN 'failed'
            WHEN list_contains(coalesce(allowed_states, ['success']), status) THEN 'completed'
            ELSE 'waiting' END AS outcome,
       CASE WHEN outcome IN ('failed', 'completed') AND status <> 'running' AND last_end IS NOT NULL THEN 1 + CAST(ceil(
           greatest(epoch_us(last_end) - epoch_us(launched_at), 0) / 1e6 / if(poke_interval_s > 0, poke_interval_s, 60)
       ) AS BIGINT) END AS n_pokes
FROM run_launches l
LEFT JOIN runs r ON r.dag_id = target_dag_id AND r.dt = coalesce(target_dt, l.dt)
WHERE wait_for_completion
