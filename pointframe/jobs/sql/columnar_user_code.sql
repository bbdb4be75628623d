SELECT reading_id, time_ns,
       if(isfinite(h_vel) AND isfinite(v_vel), sqrt(h_vel * h_vel + v_vel * v_vel), NULL) AS speed,
       if(isfinite(h_accel) AND isfinite(v_accel), sqrt(h_accel * h_accel + v_accel * v_accel), NULL)
           AS acceleration,
       len(list_filter(
           [h_accel, h_vel, h_bearing, v_accel, v_vel, v_bearing], lambda x: isfinite(x)
       ))::INT AS n_fields
FROM sensor_readings
