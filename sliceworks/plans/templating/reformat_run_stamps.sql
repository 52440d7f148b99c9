SELECT run_id, run_stamp,
       CASE WHEN regexp_full_match(run_stamp, '[0-9]{8}T[0-9]{6}') AND year(t) >= 1
                 AND strftime(t, '%Y%m%dT%H%M%S') = run_stamp
            THEN strftime(t, '%Y-%m-%d-%H-%M') END AS formatted
FROM (SELECT *, try_strptime(run_stamp, '%Y%m%dT%H%M%S') AS t FROM dag_runs)
