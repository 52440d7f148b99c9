WITH upstream AS (SELECT dag_id, task_id, unnest(upstream_task_ids) AS name FROM dag_tasks), placeholders AS (
    SELECT dag_id, task_id, unnest(regexp_extract_all(command, '\{\{ *[A-Za-z0-9_.]+ *\}\}')) AS placeholder
    FROM dag_tasks
)
SELECT dag_id, task_id, 'undefined_upstream' AS problem, name AS reference
FROM upstream u
WHERE name IS NOT NULL AND NOT EXISTS (FROM dag_tasks t WHERE t.dag_id = u.dag_id AND t.task_id = u.name)
UNION
SELECT dag_id, task_id, 'unknown_trigger_rule', trigger_rule
FROM dag_tasks
WHERE trigger_rule NOT IN (
    'all_success', 'all_failed', 'all_done', 'one_success', 'one_failed', 'none_failed', 'none_skipped', 'dummy'
)
UNION
SELECT dag_id, task_id, 'unknown_awaited_task', concat_ws('.', waits_for.dag_id, waits_for.task_id)
FROM dag_tasks s
WHERE waits_for.dag_id IS NOT NULL
  AND NOT EXISTS (FROM dag_tasks t WHERE t.dag_id = s.waits_for.dag_id AND t.task_id = s.waits_for.task_id)
UNION
SELECT dag_id, task_id, 'unknown_target', trigger_dag_id
FROM dag_tasks
WHERE trigger_dag_id IS NOT NULL AND trigger_dag_id NOT IN (SELECT dag_id FROM dags)
UNION
SELECT dag_id, task_id, 'unknown_variable', variable_key
FROM dag_tasks
WHERE variable_key IS NOT NULL AND variable_key NOT IN (SELECT variable_key FROM global_variables)
UNION
SELECT dag_id, task_id, 'unresolved_placeholder', placeholder
FROM placeholders
WHERE trim(placeholder, '{} ') NOT IN (
      'ds', 'ds_nodash', 'ts', 'ts_nodash', 'prev_ds', 'next_ds', 'dag.dag_id',
      'execution_date', 'data_interval_start', 'data_interval_end', 'prev_execution_date'
  )
  AND trim(placeholder, '{} ') NOT IN (
      SELECT 'var.value.' || variable_key FROM global_variables WHERE variable_value IS NOT NULL
  )
