SELECT row_number() OVER (ORDER BY time_ns DESC, sensor_id, reading_id) AS row_no,
       reading_id, sensor_id, time_ns, h_vel
FROM sensor_readings
