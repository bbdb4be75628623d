WITH {{judged}},
to_encode AS (SELECT [batch_id, line_number] AS id, * FROM parsed_values),
{{encoded}}
SELECT measurement, time_ns, untimed || ' ' || time_ns AS line, count(*) AS copies
FROM judged JOIN encoded ON id = [batch_id, line_number]
WHERE outcome = 'accepted'
GROUP BY measurement, time_ns, untimed
