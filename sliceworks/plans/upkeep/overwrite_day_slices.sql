SELECT row_id, dt, name, location, age
FROM training_rows
QUALIFY dt NOT BETWEEN '2024-03-01' AND '2024-03-07'
     OR isodow(dt) <= 5 AND row_id = min(row_id) OVER (PARTITION BY dt, name, location, age)
