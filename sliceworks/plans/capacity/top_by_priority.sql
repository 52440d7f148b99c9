WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
)
SELECT attempt_id, pool, dt, priority_weight, CAST(row_number() OVER in_order AS INTEGER) AS slot_no
FROM attempts JOIN slot_pools USING (pool)
WINDOW in_order AS (PARTITION BY pool, dt ORDER BY priority_weight NULLS LAST, queued_at NULLS LAST, attempt_id)
QUALIFY slot_no <= slots
