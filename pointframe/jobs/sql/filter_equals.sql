WITH {{points}}
SELECT point_id, max(s) FILTER (is_tag AND column_name = 'host') AS host,
       max(f) FILTER (column_name = 'cpu_load') AS cpu_load, time_ns
FROM writable_values
WHERE measurement = 'machine'
GROUP BY point_id, time_ns
HAVING bool_or(is_tag AND column_name = 'region' AND s = 'upland')
   AND bool_or(column_name = 'isActive' AND b)
