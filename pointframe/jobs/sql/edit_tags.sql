WITH {{points}}
SELECT point_id, column_name AS tag_key, s AS tag_value
FROM entries
WHERE is_tag AND column_name NOT IN ('env', 'region', 'host', 'trace')
UNION ALL
SELECT point_id, unnest(['env', 'region']), unnest(['archive', 'outer ring']) FROM points
