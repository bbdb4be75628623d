-- Each write call's default tags.
defaults AS (
    SELECT batch_id, e.key AS column_name, arg_max_null(e.value, place) AS s
    FROM (
        SELECT batch_id, unnest(chosen) AS e, generate_subscripts(chosen, 1) AS place
        FROM (
            SELECT batch_id, if(len(default_tags) > 0, default_tags, client_tags) AS chosen
            FROM write_batches
        )
    )
    WHERE e.key <> ''
    GROUP BY ALL
)
