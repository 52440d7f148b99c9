SELECT hour AS data_interval_start, hour + INTERVAL 1 HOUR AS data_interval_end,
       if(hour = TIMESTAMP '2024-02-29 23:00:00', TIMESTAMP '2024-03-01 00:30:00', TIMESTAMP '2024-04-01 01:00:00')
           AS loaded_as_of,
       count(message_id) AS n_messages, count(DISTINCT message_key) AS n_keys,
       count(message_id) FILTER (payload IS NULL) AS n_deletes
FROM range(TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-04-01 01:00:00', INTERVAL 1 HOUR) hours(hour)
LEFT JOIN (SELECT DISTINCT * FROM topic_messages) ON date_trunc('hour', sent_at) = hour
GROUP BY hour
