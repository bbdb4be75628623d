SELECT nullif(unit, '') AS unit,
       time_ns - (time_ns % 300000000000 + 300000000000) % 300000000000 AS bucket_start_ns,
       first(avg_value ORDER BY time_ns, stat_id) AS opening_value,
       last(avg_value ORDER BY time_ns, stat_id) AS closing_value,
       min(avg_value) AS low_value, max(avg_value) AS high_value,
       first(time_ns ORDER BY avg_value, time_ns) AS low_time_ns,
       first(time_ns ORDER BY avg_value DESC, time_ns) AS high_time_ns
FROM unit_stats
WHERE isfinite(avg_value)
GROUP BY 1, 2
