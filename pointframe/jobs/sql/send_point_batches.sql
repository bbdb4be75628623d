WITH {{stamped_points}},
to_encode AS (
    SELECT point_id AS id, v.*, list_position(tag_order, column_name) AS priority
    FROM stamped_values v LEFT JOIN write_batches USING (batch_id)
),
{{encoded}},
bodies AS (
    SELECT batch_id, count(*) AS n_lines,
           string_agg(concat_ws(' ', untimed, wide_ns), chr(10) ORDER BY point_id) AS body
    FROM writable JOIN encoded ON id = point_id
    GROUP BY batch_id
)
SELECT batch_id, coalesce(nullif(db_name, ''), nullif(client_db, '')) AS db_name, n_lines, body,
       strlen(body) AS body_bytes, strlen(body) >= coalesce(gzip_threshold, 1000) AS gzipped
FROM bodies LEFT JOIN write_batches USING (batch_id)
