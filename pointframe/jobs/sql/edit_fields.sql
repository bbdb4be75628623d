WITH {{points}}
SELECT point_id, column_name AS field_key, column_type AS kind, f, i, s, b
FROM entries
WHERE NOT is_tag
  AND column_name NOT IN ('checked', 'revision', 'gain', 'code', 'message', 'v_bearing')
UNION ALL SELECT point_id, 'checked', 'boolean', NULL, NULL, NULL, true FROM points
UNION ALL SELECT point_id, 'revision', 'integer', NULL, 2, NULL, NULL FROM points
UNION ALL SELECT point_id, 'gain', 'float', 1.0, NULL, NULL, NULL FROM points
UNION ALL SELECT point_id, 'code', 'string', NULL, NULL, 'hidden', NULL FROM points
