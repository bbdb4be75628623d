SELECT avg(avg_value) FILTER (isfinite(avg_value)) AS avg,
       max(max_value) FILTER (isfinite(max_value)) AS max,
       time_ns - time_ns % 300000000000 AS time_ns, nullif(unit, '') AS unit
FROM unit_stats s
WHERE s.time_ns >= epoch_ns(TIMESTAMP '2025-03-14 23:00:00')
  AND (isfinite(avg_value) OR isfinite(max_value))
GROUP BY 3, 4
