SELECT task_id, count(DISTINCT attempt_id) AS n_attempts, max(try_number) AS max_try, max(end_ts) AS last_end
FROM task_instances
WHERE dt = '2024-02-29' AND dag_id = 'warehouse_shard_sync'
GROUP BY task_id
