WITH RECURSIVE links AS (
    SELECT * FROM (SELECT dag_id AS here, unnest([trigger_dag_id, waits_for.dag_id]) AS there FROM dag_tasks)
    WHERE here IN (SELECT dag_id FROM dags) AND there IN (SELECT dag_id FROM dags)
), both_ways AS (
    SELECT here, there FROM links UNION SELECT there, here FROM links
), tied AS (
    SELECT dag_id, dag_id AS other FROM dags
    UNION
    SELECT dag_id, there FROM tied JOIN both_ways ON here = other
)
SELECT dag_id, min(other) AS group_id, count(*) AS group_size FROM tied GROUP BY dag_id
