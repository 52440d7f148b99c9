WITH named AS (
    SELECT dag_id, task_id, trigger_rule, unnest(list_distinct(upstream_task_ids)) AS parent FROM dag_tasks
), pushes AS (
    SELECT dag_id, dt, task_id AS parent, push_id, pushed_value FROM passed_values
    WHERE value_key = 'return_value'
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY pushed_at DESC, push_id DESC) = 1
)
SELECT DISTINCT dag_id, dt, task_id, parent AS upstream_task_id, push_id, pushed_value AS pulled_value
FROM task_instances JOIN named USING (dag_id, task_id) LEFT JOIN pushes USING (dag_id, dt, parent)
