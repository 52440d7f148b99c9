SELECT CAST(row_id AS VARCHAR) AS message_key, dt, name, location, age FROM training_rows
