WITH {{points}}
SELECT point_id,
       coalesce(string_agg(column_name, '|' ORDER BY column_name) FILTER (is_tag), '') AS tag_names,
       coalesce(string_agg(column_name, '|' ORDER BY column_name) FILTER (NOT is_tag), '')
           AS field_names,
       coalesce(string_agg(coalesce(column_type, 'null'), '|' ORDER BY column_name)
           FILTER (NOT is_tag), '') AS field_kinds,
       count(*) FILTER (NOT is_tag) > 0 AS has_fields
FROM points LEFT JOIN entries USING (point_id)
GROUP BY point_id
