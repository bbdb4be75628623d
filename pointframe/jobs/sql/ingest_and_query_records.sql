WITH {{judged}},
chosen AS (
    SELECT [batch_id, line_number] AS id, *
    FROM checked_values
    WHERE measurement = 'machine'
    QUALIFY bool_and(column_type = expected_type) OVER (PARTITION BY batch_id, line_number)
        AND bool_or(column_name = 'region' AND s = 'upland') OVER (PARTITION BY batch_id, line_number)
),
selected (column_name) AS (VALUES ('chip'), ('disk_free'), ('host'), ('isActive'), ('mem_total')),
to_encode AS (FROM chosen SEMI JOIN selected USING (column_name)),
{{encoded}},
records AS (
    SELECT id, time_ns,
           list((column_type IS NOT NULL, f, i, s, b) ORDER BY column_name) AS ties,
           string_agg(
               '"' || column_name || '":' || coalesce(plain, i::VARCHAR, to_json(s)::VARCHAR, b::VARCHAR, 'null'),
               ',' ORDER BY column_name
           ) AS members
    FROM (SELECT DISTINCT id, time_ns FROM chosen)
    CROSS JOIN selected
    LEFT JOIN to_encode USING (id, time_ns, column_name)
    LEFT JOIN plain_floats ON shortest = f::VARCHAR
    GROUP BY id, time_ns
)
SELECT row_number() OVER (ORDER BY time_ns DESC, ties) AS row_no, time_ns,
       '{' || members || ',"time":' || time_ns || '}' AS record, untimed || ' ' || time_ns AS line
FROM records LEFT JOIN encoded USING (id)
