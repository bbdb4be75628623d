WITH to_parse AS (FROM raw_lines),
{{parsed}},
first_uses AS (
    SELECT *, count(*) OVER (PARTITION BY measurement, column_name) AS n_uses
    FROM parsed_values
    QUALIFY row_number() OVER (
        PARTITION BY measurement, column_name ORDER BY batch_id, line_number
    ) = 1
)
SELECT measurement, column_name, k.column_type IS NOT NULL AS was_known,
       coalesce(k.column_type, u.column_type) AS column_type,
       batch_id AS first_batch_id, line_number AS first_line_number, coalesce(n_uses, 0) AS n_uses
FROM first_uses u FULL JOIN known_columns k USING (measurement, column_name)
