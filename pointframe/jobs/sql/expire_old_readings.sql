WITH finite_values AS (
    FROM (
        UNPIVOT sensor_readings ON h_accel, h_vel, h_bearing, v_accel, v_vel, v_bearing
        INTO NAME field_key VALUE reading
    )
    WHERE isfinite(reading)
)
SELECT if(hour < epoch_ns(TIMESTAMP '2025-03-13'), 'summary', 'raw') AS tier, sensor_id, field_key,
       hour AS time_ns, count(*) AS n_values, avg(reading) AS avg_value, max(reading) AS max_value
FROM (
    SELECT * EXCLUDE (time_ns), time_ns - (time_ns % 3600000000000 + 3600000000000) % 3600000000000 AS hour
    FROM finite_values
)
GROUP BY ALL
