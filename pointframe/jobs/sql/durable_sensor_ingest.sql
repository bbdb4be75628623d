WITH to_parse AS (FROM raw_lines),
{{parsed}},
{{sensor_rows}},
stored AS (
    SELECT id, time_ns, h_vel FROM sensor_rows
    UNION ALL
    SELECT max(s) FILTER (column_name = 'id'), time_ns, max(f) FILTER (column_name = 'h_vel')
    FROM parsed_values
    WHERE measurement = 'sensor'
    GROUP BY batch_id, line_number, time_ns
    HAVING bool_and(
        (column_type = 'tag' AND column_name IN ('id', 'name', 'model', 'location'))
        OR (column_type = 'float' AND regexp_full_match(column_name, '[hv]_(accel|vel|bearing)'))
    )
)
SELECT id, count(*) AS n_points, min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns,
       max(h_vel) AS max_h_vel
FROM stored
GROUP BY id
