WITH people AS (
    SELECT *, CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(age AS INTEGER) END AS years
    FROM training_rows
)
SELECT row_id, name, location, years AS age,
       CASE WHEN years < 18 THEN 'below_18' WHEN years > 60 THEN 'above_60' ELSE 'between_18_and_60' END AS branch
FROM people
WHERE years IS NOT NULL
