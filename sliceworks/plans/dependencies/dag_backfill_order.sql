WITH RECURSIVE links AS (
    SELECT *
    FROM (
        SELECT dag_id AS source, trigger_dag_id AS target FROM dag_tasks
        UNION
        SELECT waits_for.dag_id, dag_id FROM dag_tasks
    )
    WHERE source <> target AND source IN (SELECT dag_id FROM dags) AND target IN (SELECT dag_id FROM dags)
), paths AS (
    SELECT source, target FROM links
    UNION
    SELECT p.source, l.target FROM paths p JOIN links l ON l.source = p.target
), sound AS (
    SELECT dag_id FROM dags
    EXCEPT
    SELECT target FROM paths WHERE source IN (SELECT source FROM paths WHERE source = target)
), depths AS (
    SELECT dag_id, 0 AS depth FROM sound
    UNION
    SELECT target, depth + 1 FROM depths JOIN links ON source = dag_id WHERE target IN (SELECT dag_id FROM sound)
)
SELECT dag_id, max(depth) AS step FROM dags LEFT JOIN depths USING (dag_id) GROUP BY dag_id
