WITH to_parse AS (FROM raw_lines),
{{parsed}}
SELECT batch_id, line_number, NOT ok AS malformed, v.* EXCLUDE (batch_id, line_number)
FROM parsed LEFT JOIN parsed_values v USING (batch_id, line_number)
