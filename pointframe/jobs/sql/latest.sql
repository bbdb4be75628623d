SELECT reading_id, sensor_id, time_ns, h_accel, h_vel, h_bearing, v_accel, v_vel, v_bearing
FROM sensor_readings
ORDER BY time_ns DESC, sensor_id, reading_id
LIMIT 10
