WITH to_parse AS (FROM raw_lines),
{{parsed}},
to_encode AS (SELECT [batch_id, line_number] AS id, * FROM parsed_values),
{{encoded}}
SELECT measurement, tag_text, column_name AS field_key,
       time_ns - (time_ns % 3600000000000 + 3600000000000) % 3600000000000 AS time_ns,
       count(*) AS n_values,
       avg(coalesce(f, i::DOUBLE)) AS avg_value, max(coalesce(f, i::DOUBLE)) AS max_value
FROM to_encode JOIN encoded USING (id)
WHERE column_type IN ('float', 'integer', 'uinteger')
GROUP BY 1, 2, 3, 4
