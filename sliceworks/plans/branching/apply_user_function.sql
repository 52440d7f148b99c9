WITH people AS (
    SELECT *, CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(age AS INTEGER) END AS years
    FROM training_rows
)
SELECT row_id, name, CAST(years AS BIGINT) + 5 AS shifted_age, '2024-03-31' AS ds, 'training_shift' AS dag_id
FROM people
