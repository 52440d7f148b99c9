WITH people AS (
    SELECT *, CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(age AS INTEGER) END AS years
    FROM training_rows
), checked AS (
    SELECT row_id, batch_id, dt, left(name, 30) AS name, left(location, 100) AS location, years AS age,
           coalesce(length(rtrim(people.name, ' ')), 0) <= 30
               AND coalesce(length(rtrim(people.location, ' ')), 0) <= 100
               AND (people.age IS NULL OR years IS NOT NULL) AS fits
    FROM people
)
SELECT row_number() OVER (ORDER BY dt, row_id) AS id, row_id, name, location, age,
       strftime(dt, '%Y-%m-%d') AS ds, 'training_load' AS dag_id
FROM checked
WHERE batch_id NOT IN (SELECT batch_id FROM checked WHERE NOT fits)
