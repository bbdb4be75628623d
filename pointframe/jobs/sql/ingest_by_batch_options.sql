WITH to_parse AS (FROM raw_lines),
{{parsed}},
calls AS (
    SELECT batch_id, coalesce(nullif(db_name, ''), nullif(client_db, '')) AS db,
           coalesce(accept_partial, true) AS is_partial
    FROM write_batches
    WHERE db IS NOT NULL
),
bad AS (
    SELECT batch_id, line_number FROM parsed WHERE NOT ok
    UNION
    SELECT batch_id, line_number
    FROM parsed_values JOIN calls USING (batch_id)
    QUALIFY column_type <> first_value(column_type) OVER (
        PARTITION BY db, measurement, column_name ORDER BY batch_id, line_number
    )
)
SELECT db AS db_name, measurement, count(*) AS stored_rows, count(DISTINCT batch_id) AS n_batches,
       min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns
FROM parsed JOIN calls USING (batch_id) ANTI JOIN bad USING (batch_id, line_number)
WHERE is_partial OR batch_id NOT IN (SELECT batch_id FROM bad)
GROUP BY ALL
