WITH {{sensor_rows}}
SELECT h_accel, h_bearing, h_vel, id, location, model, name, time_ns, v_accel, v_bearing, v_vel
FROM sensor_rows
WHERE time_ns >= epoch_ns(TIMESTAMP '2025-03-12 06:00:00')
