WITH attempts AS (SELECT DISTINCT attempt_id, hostname, start_ts, end_ts FROM task_instances WHERE end_ts > start_ts),
scoped AS (
    SELECT 'worker' AS scope, hostname, start_ts, end_ts FROM attempts WHERE hostname IS NOT NULL
    UNION ALL
    SELECT 'all', NULL, start_ts, end_ts FROM attempts
),
days AS (SELECT *, unnest(range(start_ts::DATE::TIMESTAMP, end_ts, INTERVAL 1 DAY)) AS midnight FROM scoped),
changes AS (
    SELECT scope, hostname, midnight, greatest(start_ts, midnight) AS moment, 1 AS change FROM days
    UNION ALL
    SELECT scope, hostname, midnight, end_ts, -1 FROM days
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY scope, hostname, midnight ORDER BY moment) AS n FROM changes)
SELECT scope, hostname, midnight::DATE AS day, max(n)::BIGINT AS peak, if(scope = 'all', 32, 16) AS slots,
       peak > slots AS over_limit
FROM levels
GROUP BY scope, hostname, midnight
