SELECT dag_id, task_id, t.variable_key, v.variable_key IS NOT NULL AS found,
       if(v.variable_key IS NULL, 'unset', variable_value) AS variable_value
FROM dag_tasks t LEFT JOIN global_variables v ON v.variable_key = t.variable_key
