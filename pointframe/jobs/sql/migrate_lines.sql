WITH to_parse AS (FROM raw_lines),
{{parsed}},
to_encode AS (SELECT [batch_id, line_number] AS id, * FROM parsed_values),
{{encoded}}
SELECT batch_id, line_number, untimed || ' ' || time_ns AS line
FROM parsed JOIN encoded ON id = [batch_id, line_number]
