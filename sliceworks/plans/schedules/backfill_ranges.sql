WITH days AS (
    SELECT dag_id, catchup, retired,
           CAST(unnest(generate_series(start_date, DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS dt
    FROM dags
    WHERE schedule_interval IN ('0 0 * * *', '@daily', '1 day')
), missing AS (
    SELECT dag_id, dt, dt - CAST(row_number() OVER (PARTITION BY dag_id ORDER BY dt) AS INTEGER) AS stretch
    FROM days ANTI JOIN dag_runs USING (dag_id, dt)
    WHERE NOT retired
)
SELECT dag_id, min(dt) AS first_dt, max(dt) AS last_dt, CAST(count(*) AS INTEGER) AS n_days
FROM missing
GROUP BY dag_id, stretch
