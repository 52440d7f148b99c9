WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
), ordered AS (
    SELECT *, lag(state) OVER tries AS previous_state, lag(end_ts) OVER tries AS previous_end
    FROM attempts LEFT JOIN dags USING (dag_id)
    WINDOW tries AS (PARTITION BY dag_id, dt, task_id ORDER BY try_number, attempt_id)
)
SELECT dag_id, dt, task_id, count(*) AS n_attempts,
       CAST(max(try_number) AS BIGINT) - 1 > coalesce(max(retries), 0) AS too_many,
       count(*) FILTER (previous_state = 'up_for_retry'
                        AND start_ts < previous_end + to_seconds(coalesce(retry_delay_s, 300))) AS n_early,
       coalesce(last(state ORDER BY try_number, attempt_id) = 'success', false) AS recovered
FROM ordered
GROUP BY dag_id, dt, task_id
HAVING count(*) > 1
