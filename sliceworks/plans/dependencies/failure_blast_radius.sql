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
)
SELECT f.dag_id, f.dt, f.task_id, count(b.task_id) AS n_downstream,
       count(b.task_id) FILTER (ran.attempt_id IS NULL) AS n_never_ran
FROM latest f
LEFT JOIN below b ON b.dag_id = f.dag_id AND b.ancestor = f.task_id AND b.task_id <> f.task_id
LEFT JOIN latest ran ON ran.dag_id = f.dag_id AND ran.dt = f.dt AND ran.task_id = b.task_id
WHERE f.state = 'failed'
GROUP BY ALL
