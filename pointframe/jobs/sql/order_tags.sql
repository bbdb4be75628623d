WITH {{points}},
to_encode AS (
    SELECT point_id AS id, 'any' AS measurement, entries.*,
           list_position(tag_order, column_name) AS priority
    FROM points JOIN entries USING (point_id) LEFT JOIN write_batches USING (batch_id)
    WHERE is_tag AND kept
),
{{encoded}}
SELECT point_id, coalesce(tag_text, '') AS tag_text FROM points LEFT JOIN encoded ON id = point_id
