SELECT run_id, t AS execution_date, strftime(t, '%Y-%m-%d') AS ds, strftime(t, '%Y%m%d') AS ds_nodash,
       strftime(t, '%Y-%m-%dT%H:%M:%S+00:00') AS ts, strftime(t, '%Y%m%dT%H%M%S') AS ts_nodash,
       CAST(day AS TIMESTAMP) AS data_interval_start, CAST(day + 1 AS TIMESTAMP) AS data_interval_end,
       strftime(day - 1, '%Y-%m-%d') AS prev_ds, strftime(day + 1, '%Y-%m-%d') AS next_ds,
       CAST(day - 2 AS TIMESTAMP) AS two_days_ago
FROM (SELECT run_id, requested_at AS t, CAST(requested_at AS DATE) AS day FROM dag_runs)
