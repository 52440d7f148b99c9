SELECT unnest(['n_rows', 'n_failed', 'n_null_state', 'max_try', 'min_dt', 'max_dt']) AS metric_key,
       unnest([CAST(count(*) AS VARCHAR), CAST(count(*) FILTER (state = 'failed') AS VARCHAR),
               CAST(count(*) - count(state) AS VARCHAR), CAST(max(try_number) AS VARCHAR),
               strftime(min(dt), '%Y-%m-%d'), strftime(max(dt), '%Y-%m-%d')]) AS metric_value
FROM task_instances
