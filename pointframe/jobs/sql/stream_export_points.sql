WITH {{sensor_rows}},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM sensor_rows),
to_encode AS (
    SELECT row_no AS id, 'sensor' AS measurement, column_name, 'tag' AS column_type,
           NULL::DOUBLE AS f, NULL::BIGINT AS i, s, NULL::BOOLEAN AS b
    FROM numbered UNPIVOT (s FOR column_name IN (id, location, model, name))
    UNION ALL
    SELECT row_no, 'sensor', column_name, 'float', f, NULL, NULL, NULL
    FROM numbered UNPIVOT (f FOR column_name IN (h_accel, h_vel, h_bearing, v_accel, v_vel, v_bearing))
),
{{encoded}}
SELECT untimed || ' ' || time_ns AS line, count(*) AS copies
FROM numbered JOIN encoded ON encoded.id = row_no
GROUP BY line
