WITH attempts AS (
    SELECT DISTINCT * FROM task_instances
)
SELECT CAST(start_ts AS DATE) AS day, coalesce(pool, 'none') AS pool, count(*) AS n_attempts,
       count(*) FILTER (state IN ('failed', 'up_for_retry')) AS n_failures
FROM attempts
WHERE logged_at < CAST(start_ts AS DATE) + INTERVAL 48 HOUR
GROUP BY 1, 2
