SELECT sensor_id, field_key, time_ns, value
FROM sensor_readings
UNPIVOT (value FOR field_key IN (h_accel, h_vel, h_bearing, v_accel, v_vel, v_bearing))
WHERE isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, field_key ORDER BY time_ns DESC, reading_id DESC
) = 1
