FROM (
    SELECT sensor_id, time_ns,
           arg_max(h_accel, reading_id) FILTER (isfinite(h_accel)) AS h_accel,
           arg_max(h_vel, reading_id) FILTER (isfinite(h_vel)) AS h_vel,
           arg_max(h_bearing, reading_id) FILTER (isfinite(h_bearing)) AS h_bearing,
           arg_max(v_accel, reading_id) FILTER (isfinite(v_accel)) AS v_accel,
           arg_max(v_vel, reading_id) FILTER (isfinite(v_vel)) AS v_vel,
           arg_max(v_bearing, reading_id) FILTER (isfinite(v_bearing)) AS v_bearing,
           count(DISTINCT reading_id) AS n_versions
    FROM sensor_readings
    GROUP BY sensor_id, time_ns
)
WHERE coalesce(h_accel, h_vel, h_bearing, v_accel, v_vel, v_bearing) IS NOT NULL
