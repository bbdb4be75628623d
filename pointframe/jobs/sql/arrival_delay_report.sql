SELECT received_at::DATE AS arrival_day, nullif(model, '') AS model,
       CASE WHEN delay < 0 THEN 'ahead' WHEN delay <= 60000000000 THEN 'minute'
            WHEN delay <= 3600000000000 THEN 'hour' WHEN delay <= 86400000000000 THEN 'day'
            ELSE 'older' END AS delay_class,
       count(DISTINCT reading_id) AS n_readings, count(DISTINCT sensor_id) AS n_sensors
FROM (SELECT *, epoch_ns(received_at)::HUGEINT - time_ns AS delay FROM sensor_readings)
LEFT JOIN sensors USING (sensor_id)
GROUP BY 1, 2, 3
