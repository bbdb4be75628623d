WITH {{line_errors}},
{{reasons}}
SELECT batch_id, attempt, line_number, coalesce(error_message, reason) AS error_message, original_line
FROM reasons LEFT JOIN line_errors USING (batch_id, attempt)
