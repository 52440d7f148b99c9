WITH people AS (
    SELECT *, CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(age AS INTEGER) END AS years
    FROM training_rows
)
SELECT row_id, 'name' AS column_name, 'too_long' AS reason, name AS bad_value
FROM people WHERE length(rtrim(name, ' ')) > 30
UNION ALL
SELECT row_id, 'location', 'too_long', location FROM people WHERE length(rtrim(location, ' ')) > 100
UNION ALL
SELECT row_id, 'age', if(regexp_full_match(age, ' *[+-]?[0-9]+ *'), 'out_of_range', 'not_integer'), age
FROM people WHERE age IS NOT NULL AND years IS NULL
