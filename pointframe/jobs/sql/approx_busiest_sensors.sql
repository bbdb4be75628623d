SELECT sensor_id, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM sensor_readings
GROUP BY sensor_id
QUALIFY approx_rows * 1000 >= total_rows
