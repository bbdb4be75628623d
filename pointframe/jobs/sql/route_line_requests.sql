WITH {{units}},
batches AS (
    SELECT batch_id, count(*) AS n_lines, count(unit) AS n_with_unit, min(unit) AS unit, max(unit) AS other_unit,
           sha256(string_agg(line, chr(10) ORDER BY line_number)) AS digest
    FROM raw_lines LEFT JOIN units ON raw_lines.time_unit IS NOT DISTINCT FROM units.time_unit
    WHERE line <> ''
    GROUP BY batch_id
),
routed AS (
    SELECT batches.*, accept_partial, coalesce(nullif(db_name, ''), nullif(client_db, '')) AS target,
           CASE WHEN target IS NULL THEN 'no_database'
                WHEN n_with_unit < n_lines THEN 'unknown_unit'
                WHEN unit <> other_unit THEN 'mixed_units'
                ELSE 'sent'
           END AS outcome
    FROM batches LEFT JOIN write_batches USING (batch_id)
)
SELECT batch_id, n_lines, outcome, target AS db_name, time_unit,
       coalesce(accept_partial, true) AS accept_partial, digest AS body_sha256
FROM routed JOIN units USING (unit)
WHERE outcome = 'sent' AND time_unit LIKE '%second'
UNION ALL BY NAME
SELECT batch_id, n_lines, outcome FROM routed WHERE outcome <> 'sent'
