SELECT time_ns - (time_ns % 300000000000 + 300000000000) % 300000000000 AS time_ns,
       count(*) AS n_rows,
       avg(avg_value) FILTER (isfinite(avg_value)) AS avg_value,
       max(max_value) FILTER (isfinite(max_value)) AS max_value
FROM unit_stats s
WHERE (isfinite(s.avg_value) OR isfinite(s.max_value))
  AND epoch_ns(received_at) - 3600000000000 <= s.time_ns
GROUP BY 1
