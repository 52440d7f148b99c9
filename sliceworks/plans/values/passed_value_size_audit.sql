SELECT dag_id, task_id, value_key, count(*) AS n_pushes, CAST(sum(size) AS BIGINT) AS total_bytes,
       max(size) AS max_bytes, count(*) FILTER (size > 65536) AS n_oversize
FROM (SELECT *, coalesce(strlen(pushed_value), 0) AS size FROM passed_values)
GROUP BY dag_id, task_id, value_key
