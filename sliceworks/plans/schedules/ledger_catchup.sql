WITH days AS (
    SELECT dag_id, catchup, retired,
           CAST(unnest(generate_series(start_date, DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS dt
    FROM dags
    WHERE schedule_interval IN ('0 0 * * *', '@daily', '1 day')
)
SELECT dag_id, dt, CAST(dt AS TIMESTAMP) AS data_interval_start, CAST(dt + 1 AS TIMESTAMP) AS data_interval_end
FROM days ANTI JOIN dag_runs USING (dag_id, dt)
WHERE coalesce(catchup, true) OR dt = DATE '2024-03-31'
