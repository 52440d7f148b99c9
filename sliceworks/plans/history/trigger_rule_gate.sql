WITH latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), named AS (
    SELECT dag_id, task_id, trigger_rule, unnest(list_distinct(upstream_task_ids)) AS parent FROM dag_tasks
), counts AS (
    SELECT r.dag_id, r.dt, n.task_id, n.trigger_rule, count(*) AS n_upstream,
           count(*) FILTER (state = 'success') AS n_success, count(*) FILTER (state = 'failed') AS n_failed,
           count(*) FILTER (state = 'skipped') AS n_skipped
    FROM (SELECT DISTINCT dag_id, dt FROM task_instances) r
    JOIN named n ON n.dag_id = r.dag_id
    LEFT JOIN latest a ON a.dag_id = r.dag_id AND a.dt = r.dt AND a.task_id = n.parent
    GROUP BY ALL
)
SELECT * EXCLUDE (trigger_rule), n_success = n_upstream AS all_success, n_failed = n_upstream AS all_failed,
       n_success + n_failed = n_upstream AS all_done, n_success > 0 AS one_success, n_failed > 0 AS one_failed,
       n_failed = 0 AS none_failed, n_skipped = 0 AS none_skipped,
       n_success + n_failed + n_skipped = n_upstream AS settled,
       CASE coalesce(trigger_rule, 'all_success')
           WHEN 'all_success' THEN all_success WHEN 'all_failed' THEN all_failed WHEN 'all_done' THEN all_done
           WHEN 'one_success' THEN one_success WHEN 'one_failed' THEN one_failed
           WHEN 'none_failed' THEN none_failed WHEN 'none_skipped' THEN none_skipped WHEN 'dummy' THEN true
       END AS fires
FROM counts
