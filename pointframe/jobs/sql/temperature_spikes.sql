WITH {{samples}}
SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY location, hour_of_day) AS usual_value
FROM (
    SELECT DISTINCT sample_id, location,
           ((time_ns % 86400000000000 + 86400000000000) % 86400000000000 // 3600000000000)::INT
               AS hour_of_day,
           value
    FROM samples
    WHERE isfinite(value) AND location <> ''
)
QUALIFY abs(value - usual_value) > 10
