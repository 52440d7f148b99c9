WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
)
SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern, count(*) AS approx_count
FROM attempts
WHERE state IN ('failed', 'up_for_retry') AND message IS NOT NULL
GROUP BY pattern
QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
