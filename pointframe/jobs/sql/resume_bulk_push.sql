WITH {{line_errors}},
sent AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY line_number) AS place,
           count(*) OVER (PARTITION BY batch_id) AS n_lines
    FROM raw_lines
    WHERE line <> ''
),
last_replies AS (
    SELECT batch_id, status, failed, named,
           json_extract_string(document, '$.error')
               ILIKE '%partial write of line protocol occurred%' AS is_partial
    FROM replies LEFT JOIN (
        SELECT batch_id, attempt, list(coalesce(line_number, 0)) AS named FROM line_errors GROUP BY ALL
    ) USING (batch_id, attempt)
    QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)
)
SELECT batch_id, line_number, line,
       CASE WHEN status IS NULL THEN 'unanswered'
            WHEN is_partial AND list_min(named) >= 1 AND list_max(named) <= n_lines
                THEN 'line_refused'
            ELSE 'batch_failed' END AS cause,
       status
FROM sent LEFT JOIN last_replies USING (batch_id)
WHERE coalesce(failed, true) AND (cause <> 'line_refused' OR list_contains(named, place))
