WITH {{judged}}
SELECT measurement, column_name, column_type AS found_type, expected_type, count(*) AS n_lines,
       count(DISTINCT batch_id) AS n_batches, count(DISTINCT nullif(writer, '')) AS n_writers,
       min(batch_id) AS first_batch_id
FROM checked_values LEFT JOIN write_batches USING (batch_id)
WHERE column_type <> expected_type
GROUP BY ALL
