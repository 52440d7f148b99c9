WITH ledger AS (
    SELECT DISTINCT dt, dag_id FROM dag_runs WHERE dt IS NOT NULL AND dag_id IS NOT NULL
), tokens AS (
    SELECT dag_id, task_id, generate_subscripts(found, 1) AS place, unnest(found) AS token
    FROM (SELECT *, regexp_extract_all(command, '\{\{ *[A-Za-z0-9_.]+ *\}\}|[^{]+|\{|^$') AS found FROM dag_tasks)
), filled AS (
    SELECT dag_id, dt, task_id, place, token,
           CASE name WHEN 'ds' THEN strftime(dt, '%Y-%m-%d')
                     WHEN 'prev_ds' THEN strftime(dt - 1, '%Y-%m-%d')
                     WHEN 'next_ds' THEN strftime(dt + 1, '%Y-%m-%d')
                     WHEN 'ds_nodash' THEN strftime(dt, '%Y%m%d')
                     WHEN 'ts' THEN strftime(dt, '%Y-%m-%dT00:00:00+00:00')
                     WHEN 'ts_nodash' THEN strftime(dt, '%Y%m%dT000000')
                     WHEN 'dag.dag_id' THEN dag_id
                     ELSE variable_value END AS filling
    FROM (SELECT *, CASE WHEN starts_with(token, '{{') THEN trim(token, '{ }') END AS name FROM tokens)
    JOIN ledger USING (dag_id)
    LEFT JOIN global_variables ON name = 'var.value.' || variable_key
)
SELECT dag_id, dt, task_id, string_agg(coalesce(filling, token), '' ORDER BY place) AS rendered,
       CAST(count(*) FILTER (starts_with(token, '{{') AND filling IS NULL) AS INTEGER) AS n_unresolved
FROM filled
GROUP BY dag_id, dt, task_id
