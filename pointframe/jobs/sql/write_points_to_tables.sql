WITH {{stamped_points}},
sound AS (
    FROM stamped_values
    WHERE wide_ns IS NULL OR time_ns IS NOT NULL
    WINDOW point AS (PARTITION BY point_id)
    QUALIFY count(*) OVER point = count(DISTINCT column_name) OVER point
        AND bool_and(column_name NOT IN ('time', 'time_ns')) OVER point
),
checked AS (
    SELECT v.*, coalesce(k.column_type, first_value(v.column_type) OVER (
        PARTITION BY measurement, column_name ORDER BY point_id
    )) AS expected_type
    FROM sound v LEFT JOIN known_columns k USING (measurement, column_name)
)
SELECT point_id, measurement, coalesce(time_ns, epoch_ns(received_at)) AS time_ns,
       column_name, column_type, f, i, s, b
FROM checked
QUALIFY bool_and(column_type = expected_type) OVER (PARTITION BY point_id)
