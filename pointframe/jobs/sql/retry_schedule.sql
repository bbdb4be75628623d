WITH {{replies}}
SELECT batch_id, attempt,
       CASE WHEN status NOT IN (429, 503) THEN 'not_retryable' WHEN attempt > 1 THEN 'exhausted'
            WHEN asked_ms IS NULL THEN 'no_valid_header' ELSE 'retry' END AS decision,
       if(decision = 'retry', greatest(asked_ms + 1000, 0), NULL) AS wait_ms
FROM replies
WHERE failed
