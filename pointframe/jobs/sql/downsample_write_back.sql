SELECT 'stat_downsampled' AS measurement, time_ns - time_ns % 300000000000 AS time_ns,
       avg(avg_value) FILTER (isfinite(avg_value)) AS avg_value,
       max(max_value) FILTER (isfinite(max_value)) AS max_value
FROM unit_stats s
WHERE s.time_ns >= epoch_ns(TIMESTAMP '2025-03-14 23:00:00')
  AND (isfinite(s.avg_value) OR isfinite(s.max_value))
GROUP BY 2
