SELECT 'stat' AS measurement, *, row_number() OVER (ORDER BY time_ns DESC) AS row_no
FROM (
    SELECT time_ns - (time_ns % 1000000000 + 1000000000) % 1000000000 AS time_ns,
           avg(avg_value) AS mean_value
    FROM unit_stats
    WHERE isfinite(avg_value)
    GROUP BY 1
)
