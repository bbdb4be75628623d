WITH {{points}},
to_encode AS (
    SELECT point_id AS id, *, coalesce(time_ns, epoch_ns(received_at)) AS stored_ns,
           list_sort(list([column_name, s]) FILTER (is_tag) OVER (PARTITION BY point_id)) AS series
    FROM writable_values
    WHERE wide_ns IS NULL OR time_ns IS NOT NULL
),
{{encoded}}
SELECT measurement, tag_text, stored_ns AS time_ns, column_name AS field_key, point_id, f, i, s, b
FROM to_encode JOIN encoded USING (id)
WHERE NOT is_tag
QUALIFY point_id = max(point_id) OVER (PARTITION BY measurement, series, stored_ns, column_name)
