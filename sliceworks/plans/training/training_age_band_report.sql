WITH people AS (
    SELECT *, CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(age AS INTEGER) END AS years
    FROM training_rows
), checked AS (
    SELECT row_id, batch_id, dt, left(name, 30) AS name, left(location, 100) AS location, years AS age,
           coalesce(length(rtrim(people.name, ' ')), 0) <= 30
               AND coalesce(length(rtrim(people.location, ' ')), 0) <= 100
               AND (people.age IS NULL OR years IS NOT NULL) AS fits
    FROM people
), loaded AS (
    SELECT row_number() OVER (ORDER BY row_id) AS id, name, location, age FROM checked WHERE fits
)
SELECT CASE WHEN age < 18 THEN 'below_18' WHEN age > 60 THEN 'above_60' ELSE 'between_18_and_60' END AS age_band,
       count(*) AS n_people, min(age) AS min_age, max(age) AS max_age, CAST(sum(id) AS BIGINT) AS id_sum
FROM (SELECT id, CAST(age AS BIGINT) + 5 AS age FROM loaded WHERE age IS NOT NULL)
GROUP BY age_band
