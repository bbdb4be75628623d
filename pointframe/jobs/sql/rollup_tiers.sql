SELECT tier, nullif(location, '') AS location,
       time_ns - (time_ns % width + width) % width AS time_ns, count(*) AS n_values,
       avg(h_vel) AS avg_h_vel, min(h_vel) AS min_h_vel, max(h_vel) AS max_h_vel
FROM (
    SELECT location, time_ns, h_vel, unnest(['5m', '1h', '1d']) AS tier,
           unnest([300000000000, 3600000000000, 86400000000000]) AS width
    FROM sensor_readings LEFT JOIN sensors USING (sensor_id)
    WHERE isfinite(h_vel)
)
GROUP BY 1, 2, 3
