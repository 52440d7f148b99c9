WITH RECURSIVE edges AS (
    SELECT named.*
    FROM (SELECT dag_id, task_id, unnest(list_distinct(upstream_task_ids)) AS parent FROM dag_tasks) named
    JOIN dag_tasks defined ON defined.dag_id = named.dag_id AND defined.task_id = named.parent
), below AS (
    SELECT dag_id, parent AS ancestor, task_id FROM edges
    UNION
    SELECT b.dag_id, b.ancestor, e.task_id FROM below b JOIN edges e ON e.dag_id = b.dag_id AND e.parent = b.task_id
), sound AS (
    SELECT dag_id, task_id FROM dag_tasks
    EXCEPT
    SELECT b.dag_id, b.task_id FROM below b JOIN below c USING (dag_id, ancestor) WHERE c.task_id = c.ancestor
), depths AS (
    SELECT dag_id, task_id, 0 AS depth FROM sound
    UNION
    SELECT e.dag_id, e.task_id, depth + 1
    FROM depths d
    JOIN edges e ON e.dag_id = d.dag_id AND e.parent = d.task_id
    JOIN sound s ON s.dag_id = e.dag_id AND s.task_id = e.task_id
), levels AS (
    SELECT dag_id, task_id, max(depth) AS level FROM dag_tasks LEFT JOIN depths USING (dag_id, task_id) GROUP BY ALL
)
SELECT *, nullif(count(level) OVER (PARTITION BY dag_id, level), 0) AS level_width FROM levels
