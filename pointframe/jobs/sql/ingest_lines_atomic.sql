WITH {{judged}}
SELECT batch_id, count(*) AS n_lines,
       if(bool_and(outcome = 'accepted'), count(*), 0) AS stored_rows,
       if(bool_and(outcome = 'accepted'), max(time_ns), NULL) AS last_time_ns,
       min(line_number) FILTER (outcome <> 'accepted') AS error_line_number,
       arg_min(outcome, line_number) FILTER (outcome <> 'accepted') AS error_kind,
       arg_min(line, line_number) FILTER (outcome <> 'accepted') AS original_line
FROM judged
GROUP BY batch_id
