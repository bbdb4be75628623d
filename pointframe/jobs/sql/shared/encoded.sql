-- The canonical line, without its time, of each id in to_encode, which has a row per tag and field.
floats AS (SELECT f FROM to_encode),
{{plain_floats}},
escapes AS (
    SELECT name,
           replace(replace(replace(regexp_replace(name, '[ ,]', '\\\0', 'g'),
               chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS as_measurement,
           replace(as_measurement, '=', '\=') AS as_name
    FROM (
        SELECT DISTINCT unnest([measurement, column_name, if(column_type = 'tag', s, '')]) AS name
        FROM to_encode
    )
),
pairs AS (
    SELECT id, m.as_measurement, column_name, column_type = 'tag' AS is_tag, priority,
           k.as_name || '=' || CASE column_type
               WHEN 'tag' THEN v.as_name
               WHEN 'float' THEN plain
               WHEN 'integer' THEN i || 'i'
               WHEN 'uinteger' THEN i || 'u'
               WHEN 'string' THEN '"' || regexp_replace(s, '["\\]', '\\\0', 'g') || '"'
               ELSE b::VARCHAR
           END AS pair
    FROM (FROM to_encode UNION ALL BY NAME SELECT 0 AS priority WHERE false)
    JOIN escapes m ON m.name = measurement
    JOIN escapes k ON k.name = column_name
    LEFT JOIN escapes v ON v.name = s
    LEFT JOIN plain_floats ON shortest = f::VARCHAR
),
encoded AS (
    SELECT id,
           coalesce(string_agg(pair, ',' ORDER BY priority NULLS LAST, column_name)
               FILTER (is_tag), '') AS tag_text,
           concat_ws(',', as_measurement, nullif(tag_text, '')) || ' '
               || string_agg(pair, ',' ORDER BY column_name) FILTER (NOT is_tag) AS untimed
    FROM pairs
    GROUP BY id, as_measurement
)
