SELECT nullif(writer, '') AS writer, write_day, count(*) AS n_batches,
       sum(n_lines)::BIGINT AS n_lines, sum(n_bytes)::BIGINT AS n_bytes,
       count(*) FILTER (throttled) AS n_throttled,
       count(*) FILTER (final_status BETWEEN 200 AND 299) AS n_delivered,
       count(*) FILTER (final_status NOT BETWEEN 200 AND 299) AS n_failed,
       count(*) FILTER (final_status IS NULL) AS n_unanswered
FROM (
    SELECT batch_id, min(received_at)::DATE AS write_day, count(*) AS n_lines,
           sum(strlen(line)) AS n_bytes
    FROM raw_lines
    WHERE line <> ''
    GROUP BY batch_id
)
LEFT JOIN (
    SELECT batch_id, arg_max(status, attempt) AS final_status,
           bool_or(status IN (429, 503)) AS throttled
    FROM write_responses
    GROUP BY batch_id
) USING (batch_id)
LEFT JOIN write_batches USING (batch_id)
GROUP BY 1, 2
