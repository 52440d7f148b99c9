WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
)
SELECT a.attempt_id, a.pool, a.priority_weight, count(*) AS n_overtakers
FROM attempts a
JOIN attempts b ON b.pool = a.pool AND b.priority_weight > a.priority_weight
               AND b.start_ts > a.queued_at AND b.start_ts < a.start_ts
GROUP BY ALL
