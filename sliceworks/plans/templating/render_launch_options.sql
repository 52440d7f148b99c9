WITH latest AS (
    SELECT * FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, dt, task_id ORDER BY try_number DESC, attempt_id DESC) = 1
), successes AS (
    SELECT dag_id, dt FROM latest GROUP BY ALL HAVING bool_and(coalesce(state IN ('success', 'skipped'), false))
), launches AS (
    SELECT *, (SELECT max(s.dt) FROM successes s WHERE s.dag_id = l.dag_id AND s.dt < l.dt) AS success_dt,
           regexp_extract_all(conf, '\{\{ *[A-Za-z0-9_.]+ *\}\}|[^{]+|\{|^$') AS found
    FROM run_launches l
), filled AS (
    SELECT launch_id, place, token,
           CASE if(starts_with(token, '{{'), trim(token, '{ }'), NULL)
               WHEN 'ds' THEN strftime(dt, '%Y-%m-%d')
               WHEN 'prev_ds' THEN strftime(dt - 1, '%Y-%m-%d')
               WHEN 'next_ds' THEN strftime(dt + 1, '%Y-%m-%d')
               WHEN 'ds_nodash' THEN strftime(dt, '%Y%m%d')
               WHEN 'ts_nodash' THEN strftime(dt, '%Y%m%dT000000')
               WHEN 'dag.dag_id' THEN dag_id
               WHEN 'ts' THEN strftime(dt, '%Y-%m-%dT00:00:00+00:00')
               WHEN 'execution_date' THEN strftime(dt, '%Y-%m-%dT00:00:00+00:00')
               WHEN 'data_interval_start' THEN strftime(dt, '%Y-%m-%dT00:00:00+00:00')
               WHEN 'data_interval_end' THEN strftime(dt + 1, '%Y-%m-%dT00:00:00+00:00')
               WHEN 'prev_execution_date' THEN strftime(success_dt, '%Y-%m-%dT00:00:00+00:00')
           END AS filling
    FROM (SELECT *, generate_subscripts(found, 1) AS place, unnest(found) AS token FROM launches)
)
SELECT launch_id, string_agg(coalesce(filling, token), '' ORDER BY place) AS rendered,
       CAST(count(*) FILTER (starts_with(token, '{{') AND filling IS NULL) AS INTEGER) AS n_unresolved
FROM run_launches LEFT JOIN filled USING (launch_id)
GROUP BY launch_id
