SELECT reading_id, time_ns,
       time_ns // 1000 AS time_us, time_ns // 1000000 AS time_ms, time_ns // 1000000000 AS time_s,
       time_ns - (time_ns % 1000000000 + 1000000000) % 1000000000 AS second_start_ns,
       time_ns - (time_ns % 300000000000 + 300000000000) % 300000000000 AS five_minute_start_ns,
       time_ns - (time_ns % 86400000000000 + 86400000000000) % 86400000000000 AS day_start_ns
FROM sensor_readings
