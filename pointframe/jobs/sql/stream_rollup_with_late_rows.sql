WITH {{samples}}
SELECT nullif(location, '') AS location,
       time_ns - (time_ns % 3600000000000 + 3600000000000) % 3600000000000 AS time_ns,
       count(*) AS n_values, avg(value) AS avg_value, max(value) AS max_value
FROM samples
WHERE isfinite(value)
GROUP BY 1, 2
