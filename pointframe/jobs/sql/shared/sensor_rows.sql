-- The readings as cleaned rows of measurement sensor.
sensor_rows AS (
    FROM (
        SELECT sensor_id::VARCHAR AS id, nullif(location, '') AS location,
               nullif(model, '') AS model, nullif(name, '') AS name, time_ns,
               if(isfinite(h_accel), h_accel, NULL) AS h_accel,
               if(isfinite(h_vel), h_vel, NULL) AS h_vel,
               if(isfinite(h_bearing), h_bearing, NULL) AS h_bearing,
               if(isfinite(v_accel), v_accel, NULL) AS v_accel,
               if(isfinite(v_vel), v_vel, NULL) AS v_vel,
               if(isfinite(v_bearing), v_bearing, NULL) AS v_bearing
        FROM sensor_readings LEFT JOIN sensors USING (sensor_id)
    )
    WHERE coalesce(h_accel, h_vel, h_bearing, v_accel, v_vel, v_bearing) IS NOT NULL
)
