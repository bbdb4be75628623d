WITH {{replies}},
bodies AS (
    SELECT batch_id, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_number) AS text
    FROM raw_lines
    WHERE line <> ''
    GROUP BY batch_id
),
sent AS (
    SELECT *, if(batch_id IN (
        SELECT batch_id FROM replies
        WHERE attempt = 1 AND status IN (429, 503) AND asked_ms IS NOT NULL
    ), 2, 1) AS attempt
    FROM bodies
)
SELECT batch_id, n_lines, sha256(text) AS body_sha256,
       strlen(text) >= coalesce(gzip_threshold, 1000) AS gzipped, attempt AS attempts,
       coalesce(status, 204) AS status, NOT coalesce(failed, false) AS delivered
FROM sent LEFT JOIN replies USING (batch_id, attempt) LEFT JOIN write_batches USING (batch_id)
