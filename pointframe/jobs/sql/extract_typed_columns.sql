WITH {{points}},
wanted (column_name, kind) AS (
    VALUES ('value', 'float'), ('disk_free', 'integer'), ('message', 'string'),
           ('isActive', 'boolean')
)
SELECT point_id,
       max(s) FILTER (is_tag AND column_name = 'location') AS location,
       max(s) FILTER (is_tag AND column_name = 'host') AS host,
       max(f) FILTER (column_name = 'value') AS value,
       max(i) FILTER (column_name = 'disk_free') AS disk_free,
       max(s) FILTER (NOT is_tag AND column_name = 'message') AS message,
       max(b) FILTER (column_name = 'isActive') AS is_active,
       string_agg(column_name, ',' ORDER BY column_name)
           FILTER (NOT is_tag AND column_type <> kind) AS wrong_kind
FROM points LEFT JOIN entries USING (point_id) LEFT JOIN wanted USING (column_name)
GROUP BY point_id
