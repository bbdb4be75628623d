WITH {{points}}
SELECT point_id, column_name, column_type, f, i, s, b
FROM entries
WHERE kept
QUALIFY bool_or(NOT is_tag) OVER (PARTITION BY point_id)
