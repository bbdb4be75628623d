SELECT sensor_id,
       time_ns - (time_ns % 300000000000 + 300000000000) % 300000000000 AS bucket_start_ns,
       count(*) AS n_rows,
       avg(h_vel) FILTER (isfinite(h_vel)) AS avg_h_vel,
       max(h_vel) FILTER (isfinite(h_vel)) AS max_h_vel,
       avg(v_vel) FILTER (isfinite(v_vel)) AS avg_v_vel,
       max(v_vel) FILTER (isfinite(v_vel)) AS max_v_vel
FROM sensor_readings
GROUP BY 1, 2
