WITH latest AS (
    SELECT *, epoch_us(TIMESTAMP '2024-04-01') - epoch_us(start_ts) AS running_us
    FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), longest AS (
    SELECT dag_id, task_id, max(epoch_us(end_ts) - epoch_us(start_ts)) AS longest_us
    FROM task_instances
    WHERE state = 'success' AND end_ts >= start_ts
    GROUP BY ALL
)
SELECT attempt_id, dag_id, dt, task_id, hostname, running_us / 1e6 AS running_s, longest_us / 1e6 AS longest_success_s
FROM latest
LEFT JOIN longest USING (dag_id, task_id)
WHERE state = 'running' AND running_us > coalesce(longest_us, 0) + 300000000
