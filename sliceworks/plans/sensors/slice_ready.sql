WITH days AS (
    SELECT dag_id, catchup, retired,
           CAST(unnest(generate_series(start_date, DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS dt
    FROM dags
    WHERE schedule_interval IN ('0 0 * * *', '@daily', '1 day')
)
SELECT dag_id, dt, count(DISTINCT attempt_id) FILTER (state = 'success') AS n_rows, n_rows >= 1 AS ready
FROM days LEFT JOIN task_instances USING (dag_id, dt)
GROUP BY dag_id, dt
