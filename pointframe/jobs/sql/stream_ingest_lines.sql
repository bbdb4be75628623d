WITH {{judged}}
SELECT batch_id, count(*) FILTER (outcome = 'accepted') AS n_stored,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'conflict') AS n_conflicts,
       coalesce(sum(n_fields) FILTER (outcome = 'accepted'), 0)::BIGINT AS n_values,
       max(time_ns) FILTER (outcome = 'accepted') AS last_time_ns
FROM judged LEFT JOIN (
    SELECT batch_id, line_number, count(*) AS n_fields
    FROM parsed_values
    WHERE column_type <> 'tag'
    GROUP BY ALL
) USING (batch_id, line_number)
GROUP BY batch_id
