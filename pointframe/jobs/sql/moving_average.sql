SELECT reading_id, sensor_id, time_ns, count(*) OVER recent AS n_values,
       avg(h_vel) OVER recent AS avg_h_vel, max(h_vel) OVER recent AS max_h_vel
FROM (SELECT DISTINCT reading_id, sensor_id, time_ns, h_vel FROM sensor_readings WHERE isfinite(h_vel))
WINDOW recent AS (
    PARTITION BY sensor_id ORDER BY time_ns::HUGEINT
    RANGE BETWEEN 300000000000 PRECEDING AND CURRENT ROW
)
