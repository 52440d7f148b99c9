WITH spans AS (
    SELECT dag_id, dt, task_id, min(start_ts) AS first_start, max(end_ts) AS last_end,
           last(state IN ('success', 'failed', 'skipped') AND end_ts IS NOT NULL ORDER BY try_number, attempt_id)
               AS has_ended
    FROM task_instances
    GROUP BY ALL
), upstream AS (SELECT DISTINCT dag_id, task_id, unnest(upstream_task_ids) AS name FROM dag_tasks), ready AS (
    SELECT s.dag_id, s.dt, s.task_id, max(e.last_end) AS ready_at, s.first_start,
           count(*) FILTER (e.has_ended IS NOT TRUE) AS n_unfinished
    FROM spans s
    JOIN upstream u ON u.dag_id = s.dag_id AND u.task_id = s.task_id
    JOIN dag_tasks t ON t.dag_id = u.dag_id AND t.task_id = u.name
    LEFT JOIN spans e ON e.dag_id = s.dag_id AND e.dt = s.dt AND e.task_id = u.name
    WHERE s.first_start IS NOT NULL
    GROUP BY s.dag_id, s.dt, s.task_id, s.first_start
)
SELECT *, if(first_start < ready_at OR n_unfinished = 0, (epoch_us(first_start) - epoch_us(ready_at)) / 1e6, NULL)
              AS delay_s
FROM ready
