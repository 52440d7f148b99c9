SELECT run_id,
       array_to_string([
           CASE WHEN field IS NULL THEN ''
                WHEN field = '' OR regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                ELSE field END
           FOR field IN [CAST(run_id AS VARCHAR), strftime(dt, '%Y-%m-%d'), dag_id, conf]
       ], ',') AS record
FROM dag_runs
