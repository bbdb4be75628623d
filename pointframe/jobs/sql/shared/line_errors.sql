-- The refused lines that the failed replies name.
{{replies}},
items AS (
    SELECT batch_id, attempt, unnest(listed) AS item, generate_subscripts(listed, 1) AS item_no
    FROM (
        SELECT *, if(
            json_type(document, '$.data') = 'OBJECT',
            [json_extract(document, '$.data')],
            json_extract(document, '$.data[*]')
        ) AS listed
        FROM replies
        WHERE failed AND regexp_matches(
            json_extract_string(document, '$.error'),
            '(?i)partial write of line protocol occurred|parsing failed for write_lp endpoint'
                || '|line protocol parsing error'
        )
    )
),
read_items AS (
    SELECT batch_id, attempt, item_no::INT AS item_no,
           nullif(json_extract_string(item, '$.line_number'), '') AS number_text,
           if(regexp_full_match(number_text, '[+-]?\d+'), TRY_CAST(number_text AS INT), NULL)
               AS line_number,
           json_extract_string(item, '$.error_message') AS error_message,
           nullif(json_extract_string(item, '$.original_line'), '') AS original_line,
           coalesce(json_type(item), 'NULL') = 'NULL' OR (
               json_type(item) = 'OBJECT'
               AND list_has_all(['error_message', 'line_number', 'original_line'], json_keys(item))
               AND NOT list_has_any(json_type(item, '$.*'), ['OBJECT', 'ARRAY'])
               AND (number_text IS NULL OR line_number IS NOT NULL)
           ) AS sound
    FROM items
),
line_errors AS (
    SELECT batch_id, attempt, item_no, line_number, error_message, original_line
    FROM read_items
    QUALIFY bool_and(sound) OVER (PARTITION BY batch_id, attempt) AND error_message <> ''
)
