WITH {{points}},
to_encode AS (SELECT point_id AS id, * FROM writable_values),
{{encoded}},
to_parse AS (
    SELECT point_id AS batch_id, 1 AS line_number, concat_ws(' ', untimed, wide_ns) AS line,
           'ns' AS time_unit, NULL::TIMESTAMP AS received_at
    FROM writable JOIN encoded ON id = point_id
),
{{parsed}},
sent AS (
    SELECT point_id, measurement, time_ns, column_name, column_type, f, i, s, b FROM writable_values
),
returned AS (SELECT * EXCLUDE (line_number) FROM parsed_values),
differences AS ((FROM sent EXCEPT FROM returned) UNION ALL (FROM returned EXCEPT FROM sent))
SELECT point_id, writable.measurement,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN point_id IN (SELECT point_id FROM differences) THEN 'altered'
            ELSE 'same' END AS verdict
FROM writable JOIN parsed ON parsed.batch_id = point_id
