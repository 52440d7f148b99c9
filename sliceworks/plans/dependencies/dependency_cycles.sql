WITH RECURSIVE edges AS (
    SELECT named.*
    FROM (SELECT dag_id, task_id, unnest(list_distinct(upstream_task_ids)) AS parent FROM dag_tasks) named
    JOIN dag_tasks defined ON defined.dag_id = named.dag_id AND defined.task_id = named.parent
), below AS (
    SELECT dag_id, parent AS ancestor, task_id FROM edges
    UNION
    SELECT b.dag_id, b.ancestor, e.task_id FROM below b JOIN edges e ON e.dag_id = b.dag_id AND e.parent = b.task_id
)
SELECT there.dag_id, there.task_id, min(there.ancestor) AS cycle_id, count(*) AS cycle_size
FROM below there
JOIN below back ON back.dag_id = there.dag_id AND back.ancestor = there.task_id AND back.task_id = there.ancestor
GROUP BY ALL
