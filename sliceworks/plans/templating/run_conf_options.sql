WITH parsed AS (SELECT run_id, try_cast(conf AS JSON) AS options FROM dag_runs WHERE trim(conf, ' ') <> '')
SELECT run_id,
       coalesce(json_type(options) = 'OBJECT', false)
           AND coalesce(json_type(options, 'reason'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(options, 'full'), 'NULL') IN ('BOOLEAN', 'NULL') AS valid,
       CASE WHEN valid THEN options ->> 'reason' END AS reason,
       CASE WHEN valid THEN (options ->> 'full') = 'true' END AS "full"
FROM parsed
