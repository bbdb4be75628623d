-- Each raw line's outcome when known_columns, and then first use, fix the types.
to_parse AS (FROM raw_lines),
{{parsed}},
checked_values AS (
    SELECT v.*, coalesce(k.column_type, first_value(v.column_type) OVER (
        PARTITION BY measurement, column_name ORDER BY batch_id, line_number
    )) AS expected_type
    FROM parsed_values v LEFT JOIN known_columns k USING (measurement, column_name)
),
judged AS (
    SELECT parsed.*, column_name, expected_type, column_type AS found_type,
           CASE WHEN NOT ok THEN 'malformed' WHEN column_name IS NOT NULL THEN 'conflict'
                ELSE 'accepted' END AS outcome
    FROM parsed LEFT JOIN (
        FROM checked_values
        WHERE column_type <> expected_type
        QUALIFY column_name = min(column_name) OVER (PARTITION BY batch_id, line_number)
    ) USING (batch_id, line_number)
)
