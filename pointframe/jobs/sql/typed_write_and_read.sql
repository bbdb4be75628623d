WITH {{judged}}
SELECT batch_id, line_number,
       max(s) FILTER (column_name = 'chip' AND column_type = 'string') AS chip,
       max(f) FILTER (column_name = 'cpu_load') AS cpu_load,
       max(i) FILTER (column_name = 'disk_free' AND column_type = 'integer') AS disk_free,
       max(s) FILTER (column_name = 'hall' AND column_type = 'tag') AS hall,
       max(s) FILTER (column_name = 'host' AND column_type = 'tag') AS host,
       max(b) FILTER (column_name = 'isActive') AS is_active,
       max(f) FILTER (column_name = 'mem_total') AS mem_total,
       max(s) FILTER (column_name = 'rack' AND column_type = 'tag') AS rack,
       max(s) FILTER (column_name = 'region' AND column_type = 'tag') AS region,
       time_ns,
       max(i) FILTER (column_name = 'uptime' AND column_type = 'uinteger') AS uptime
FROM checked_values
WHERE measurement = 'machine'
GROUP BY batch_id, line_number, time_ns
HAVING bool_and(column_type = expected_type)
