WITH {{points}},
to_encode AS (SELECT point_id AS id, * FROM writable_values),
{{encoded}}
SELECT point_id,
       untimed || if(wide_ns IS NULL, '', ' ' || time_ns // 1000000000) AS line_s,
       untimed || if(wide_ns IS NULL, '', ' ' || time_ns // 1000000) AS line_ms,
       untimed || if(wide_ns IS NULL, '', ' ' || time_ns // 1000) AS line_us
FROM writable JOIN encoded ON id = point_id
