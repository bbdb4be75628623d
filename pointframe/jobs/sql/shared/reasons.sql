-- The reason for each failed reply.
reasons AS (
    SELECT batch_id, attempt, status,
           arg_min(text, place) AS reason, arg_min(origin, place) AS reason_source
    FROM (
        SELECT batch_id, attempt, status, unnest(range(7)) AS place,
               unnest(['message', 'error', 'header', 'header', 'header', 'body', 'status']) AS origin,
               unnest([
                   json_extract_string(document, '$.message'),
                   json_extract_string(document, '$.error'),
                   header['x-platform-error-code'], header['x-store-error'],
                   header['x-database-error'], body,
                   MAP {
                       400: 'Bad Request', 401: 'Unauthorized', 403: 'Forbidden', 404: 'Not Found',
                       413: 'Request Entity Too Large', 422: 'Unprocessable Entity',
                       429: 'Too Many Requests', 500: 'Internal Server Error', 502: 'Bad Gateway',
                       503: 'Service Unavailable', 504: 'Gateway Timeout'
                   }[status]
               ]) AS text
        FROM replies
        WHERE failed
    )
    WHERE text <> ''
    GROUP BY ALL
)
