WITH attempts AS (
    SELECT DISTINCT * FROM task_instances WHERE end_ts > start_ts
), spans AS (
    SELECT dag_id, 'task' AS kind, start_ts, end_ts FROM attempts
    UNION ALL
    SELECT dag_id, 'run', min(start_ts), max(end_ts) FROM attempts GROUP BY dag_id, dt
), pieces AS (
    SELECT dag_id, kind, start_ts, end_ts,
           unnest(range(CAST(CAST(start_ts AS DATE) AS TIMESTAMP), end_ts, INTERVAL 1 DAY)) AS midnight
    FROM spans
), changes AS (
    SELECT dag_id, kind, midnight, greatest(start_ts, midnight) AS moment, 1 AS change FROM pieces
    UNION ALL
    SELECT dag_id, kind, midnight, end_ts, -1 FROM pieces
), swept AS (
    SELECT dag_id, kind, CAST(midnight AS DATE) AS day,
           CAST(sum(change) OVER (PARTITION BY dag_id, kind, midnight ORDER BY moment) AS BIGINT) AS n_open
    FROM changes
)
SELECT dag_id, day, coalesce(max(n_open) FILTER (kind = 'task'), 0) AS peak_tasks,
       max(n_open) FILTER (kind = 'run') AS peak_runs, peak_tasks > 16 AS tasks_over, peak_runs > 16 AS runs_over
FROM swept
GROUP BY dag_id, day
