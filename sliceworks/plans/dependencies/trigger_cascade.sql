WITH RECURSIVE links AS (
    SELECT DISTINCT dag_id, trigger_dag_id FROM dag_tasks WHERE trigger_dag_id IS NOT NULL
), paths AS (
    SELECT dag_id, trigger_dag_id AS target_dag_id, [trigger_dag_id] AS visited FROM links
    UNION ALL
    SELECT p.dag_id, l.trigger_dag_id, list_append(p.visited, l.trigger_dag_id)
    FROM paths p JOIN links l ON l.dag_id = p.target_dag_id
    WHERE NOT list_contains(p.visited, l.trigger_dag_id)
)
SELECT dag_id, target_dag_id, CAST(min(len(visited)) AS INTEGER) AS hops FROM paths GROUP BY ALL
