WITH {{judged}},
to_encode AS (
    SELECT [batch_id, line_number] AS id, measurement, column_name, expected_type AS column_type,
           coalesce(f, i::DOUBLE) AS f, i, s, b
    FROM checked_values v
    QUALIFY bool_and(
        v.column_type = expected_type OR (v.column_type LIKE '%integer' AND expected_type = 'float')
    ) OVER (PARTITION BY batch_id, line_number)
),
{{encoded}}
SELECT batch_id, line_number, if(id IS NULL, outcome, 'repaired') AS outcome,
       coalesce(untimed || ' ' || time_ns, line) AS line
FROM judged LEFT JOIN encoded ON id = [batch_id, line_number]
WHERE judged.outcome <> 'accepted'
