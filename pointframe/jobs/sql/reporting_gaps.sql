SELECT sensor_id, time_ns AS start_ns, lead(time_ns, 1, now_ns) OVER series AS end_ns,
       lead(time_ns) OVER series IS NULL AS still_open
FROM (
    SELECT DISTINCT sensor_id, time_ns, epoch_ns(TIMESTAMP '2025-03-15') AS now_ns
    FROM sensor_readings
    WHERE time_ns < now_ns
)
WINDOW series AS (PARTITION BY sensor_id ORDER BY time_ns)
QUALIFY end_ns - 60000000000 > start_ns
