WITH {{points}},
{{defaults}}
SELECT point_id, column_name AS tag_key, own.s AS own_value, nullif(defaults.s, '') AS new_value
FROM points
JOIN defaults USING (batch_id)
LEFT JOIN (FROM entries WHERE is_tag AND kept) own USING (point_id, column_name)
WHERE own_value IS DISTINCT FROM new_value
