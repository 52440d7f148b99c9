WITH spans AS (
    SELECT DISTINCT * FROM task_instances WHERE pool IS NOT NULL AND end_ts > start_ts
), pieces AS (
    SELECT pool, start_ts, end_ts,
           unnest(range(CAST(CAST(start_ts AS DATE) AS TIMESTAMP), end_ts, INTERVAL 1 DAY)) AS midnight
    FROM spans
), changes AS (
    SELECT pool, midnight, greatest(start_ts, midnight) AS moment, 1 AS change FROM pieces
    UNION ALL
    SELECT pool, midnight, end_ts, -1 FROM pieces
), swept AS (
    SELECT pool, CAST(midnight AS DATE) AS day,
           CAST(sum(change) OVER (PARTITION BY pool, midnight ORDER BY moment) AS BIGINT) AS n_open
    FROM changes
)
SELECT pool, day, max(n_open) AS peak, slots, peak > slots AS over_limit
FROM swept LEFT JOIN slot_pools USING (pool)
GROUP BY pool, day, slots
