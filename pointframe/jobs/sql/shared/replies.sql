-- Each reply once, with its JSON body if it has one and the wait that it validly asks for.
first_headers AS (
    SELECT batch_id, attempt, lower(h.key) AS name, arg_min_null(h.value, place) AS text
    FROM (
        SELECT batch_id, attempt, unnest(headers) AS h, generate_subscripts(headers, 1) AS place
        FROM write_responses
    )
    WHERE h.key IS NOT NULL
    GROUP BY ALL
),
replies AS (
    SELECT *, status NOT BETWEEN 200 AND 299 AS failed,
           CASE WHEN regexp_matches(coalesce(header['content-type'], ''), '(?i)^(application/json|$)')
                     AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                THEN body END AS document,
           header['retry-after'] AS retry_after,
           CASE WHEN regexp_full_match(retry_after, '\d{1,9}')
                    THEN TRY_CAST(retry_after AS BIGINT) * 1000
                WHEN regexp_full_match(
                    retry_after, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                ) THEN epoch_us(TRY_CAST(retry_after AS TIMESTAMP)) // 1000
                       - epoch_us(responded_at) // 1000
           END AS asked_ms
    FROM (SELECT DISTINCT * FROM write_responses) LEFT JOIN (
        SELECT batch_id, attempt, map(list(name), list(text)) AS header
        FROM first_headers
        GROUP BY ALL
    ) USING (batch_id, attempt)
)
