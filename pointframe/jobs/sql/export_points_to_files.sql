WITH {{points}},
to_encode AS (SELECT point_id AS id, * FROM writable_values),
{{encoded}}
SELECT point_id, concat_ws(' ', untimed, wide_ns) AS line
FROM writable JOIN encoded ON id = point_id
