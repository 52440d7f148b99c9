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
), latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), costs AS (
    SELECT dag_id, dt, task_id, greatest(epoch_us(end_ts) - epoch_us(start_ts), 0) AS cost
    FROM (SELECT DISTINCT dag_id, dt FROM task_instances)
    JOIN sound USING (dag_id)
    LEFT JOIN latest USING (dag_id, dt, task_id)
), paths AS (
    SELECT dag_id, dt, task_id, cost AS finish FROM costs
    UNION ALL
    SELECT c.dag_id, c.dt, c.task_id, max(p.finish + c.cost)
    FROM paths p
    JOIN edges e ON e.dag_id = p.dag_id AND e.parent = p.task_id
    JOIN costs c ON c.dag_id = p.dag_id AND c.dt = p.dt AND c.task_id = e.task_id
    GROUP BY c.dag_id, c.dt, c.task_id
)
SELECT dag_id, dt, max(finish) AS critical_us, first(task_id ORDER BY finish DESC, task_id) AS last_task_id, total_us
FROM paths
JOIN (SELECT dag_id, dt, CAST(sum(cost) AS BIGINT) AS total_us FROM costs GROUP BY ALL) USING (dag_id, dt)
GROUP BY dag_id, dt, total_us
