WITH {{judged}}
SELECT batch_id, line_number, outcome, measurement,
       if(outcome = 'accepted', time_ns, NULL) AS time_ns, column_name, expected_type, found_type,
       if(outcome <> 'accepted', line, NULL) AS original_line,
       coalesce(fault, format(
           'invalid column type for column ''{}'', expected {}, got {}',
           column_name, expected_type, found_type
       )) AS error_message
FROM judged
