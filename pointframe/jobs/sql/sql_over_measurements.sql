SELECT location, coalesce(t.n, 0) AS n_temperatures, mean AS mean_temperature,
       coalesce(m.n, 0) AS n_speeds, fastest AS max_h_vel
FROM (SELECT unnest(['kelvara', 'dorn hollow', 'bay=7', 'nowhere']) AS location)
LEFT JOIN (
    SELECT location, count(*) AS n, avg(value) AS mean
    FROM temperatures
    WHERE isfinite(value)
    GROUP BY location
) t USING (location)
LEFT JOIN (
    SELECT location, count(*) AS n, max(h_vel) AS fastest
    FROM sensor_readings JOIN sensors USING (sensor_id)
    WHERE isfinite(h_vel)
    GROUP BY location
) m USING (location)
