WITH RECURSIVE edges AS (
    SELECT named.*
    FROM (SELECT dag_id, task_id, unnest(list_distinct(upstream_task_ids)) AS parent FROM dag_tasks) named
    JOIN dag_tasks defined ON defined.dag_id = named.dag_id AND defined.task_id = named.parent
), below AS (
    SELECT dag_id, parent AS ancestor, task_id FROM edges
    UNION
    SELECT b.dag_id, b.ancestor, e.task_id FROM below b JOIN edges e ON e.dag_id = b.dag_id AND e.parent = b.task_id
), latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), decisions AS (
    SELECT p.dag_id, p.dt, p.task_id AS branch_task_id, e.task_id AS chosen
    FROM passed_values p
    LEFT JOIN edges e ON e.dag_id = p.dag_id AND e.parent = p.task_id AND e.task_id = p.pushed_value
    WHERE value_key = 'chosen_branch'
    QUALIFY row_number() OVER (PARTITION BY p.dag_id, p.dt, p.task_id ORDER BY pushed_at DESC, push_id DESC) = 1
)
SELECT d.dag_id, d.dt, d.branch_task_id, b.task_id, a.state, coalesce(a.state <> 'skipped', false) AS ran_anyway
FROM decisions d
JOIN below b ON b.dag_id = d.dag_id AND b.ancestor = d.branch_task_id
LEFT JOIN latest a ON a.dag_id = d.dag_id AND a.dt = d.dt AND a.task_id = b.task_id
WHERE b.task_id IS DISTINCT FROM d.chosen
  AND NOT EXISTS (SELECT 1 FROM below k WHERE k.dag_id = d.dag_id AND k.ancestor = d.chosen AND k.task_id = b.task_id)
