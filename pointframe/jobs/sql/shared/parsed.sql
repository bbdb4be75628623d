-- The non-empty rows of to_parse, flagged ok if well-formed, and a row per tag and field of those.
split_lines AS (
    WITH {{units}}
    SELECT t.*, nanos, unnest(regexp_extract(
        line,
        replace(replace(
            '(?s)^((?:[^ ,\n\\]|\\+[^\n\\])+)((?:,K=K)*) (K=V(?:,K=V)*)(?: (-?[0-9]+))?$',
            'K', '(?:[^ ,=\n\\]|\\+[^\n\\])+'),
            'V', '(?:-?[0-9]+i|[0-9]+u|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
                 || '|true|false|"(?:[^"\\]|\\.)*")'),
        ['name_part', 'tag_part', 'field_part', 'time_part']
    ))
    FROM to_parse t LEFT JOIN units u ON t.time_unit IS NOT DISTINCT FROM u.time_unit
    WHERE line <> ''
),
raw_pairs AS (
    SELECT batch_id, line_number, is_tag, name_part,
           regexp_extract(pair, '^(?:[^=\\]|\\+[^\\])+') AS raw_key,
           pair[length(raw_key) + 2:] AS raw_value
    FROM (
        SELECT batch_id, line_number, name_part, true AS is_tag,
               unnest(regexp_extract_all(tag_part, '(?:[^,\\]|\\+[^\\])+')) AS pair
        FROM split_lines
        UNION ALL
        SELECT batch_id, line_number, name_part, false, unnest(regexp_extract_all(
            field_part, '(?s)(?:[^,=\\]|\\+[^\\])+=(?:"(?:[^"\\]|\\.)*"|[^,]+)'
        ))
        FROM split_lines
    )
),
typed_pairs AS (
    SELECT batch_id, line_number,
           list_transform([name_part, raw_key, raw_value], lambda text:
               replace(replace(replace(regexp_replace(text, '\\([ ,=])', '\1', 'g'),
                   '\n', chr(10)), '\r', chr(13)), '\t', chr(9))) AS names,
           names[1] AS measurement, names[2] AS column_name,
           CASE WHEN is_tag THEN 'tag' WHEN raw_value LIKE '"%' THEN 'string'
                WHEN raw_value IN ('true', 'false') THEN 'boolean'
                WHEN raw_value LIKE '%i' THEN 'integer' WHEN raw_value LIKE '%u' THEN 'uinteger'
                ELSE 'float' END AS column_type,
           if(column_type = 'float', TRY_CAST(raw_value AS DOUBLE), NULL) AS f,
           if(column_type LIKE '%integer', TRY_CAST(raw_value[:-2] AS BIGINT), NULL) AS i,
           CASE column_type
               WHEN 'tag' THEN names[3]
               WHEN 'string' THEN regexp_replace(raw_value[2:-2], '\\(["\\])', '\1', 'g')
           END AS s,
           if(column_type = 'boolean', raw_value = 'true', NULL) AS b
    FROM raw_pairs
),
parsed AS (
    SELECT batch_id, line_number, line, received_at,
           TRY_CAST(TRY_CAST(time_part AS BIGINT)::HUGEINT * nanos AS BIGINT) AS stated_ns,
           CASE WHEN nanos IS NULL THEN 'the time unit is unknown'
                WHEN name IS NULL THEN 'the text does not follow the line syntax'
                WHEN names_time THEN 'a tag or field is named time or time_ns'
                WHEN repeats_key THEN 'a key is used twice among the tags and fields'
                WHEN NOT in_range THEN 'a number is out of range'
                WHEN time_part <> '' AND stated_ns IS NULL
                    THEN 'the time does not fit 64 bits of nanoseconds'
           END AS fault,
           fault IS NULL AS ok,
           if(ok, name, NULL) AS measurement,
           if(ok, coalesce(stated_ns, epoch_ns(received_at)), NULL) AS time_ns
    FROM split_lines LEFT JOIN (
        SELECT batch_id, line_number, measurement AS name,
               count(*) > count(DISTINCT column_name) AS repeats_key,
               bool_or(column_name IN ('time', 'time_ns')) AS names_time,
               bool_and(coalesce(isfinite(f), i IS NOT NULL OR s IS NOT NULL OR b IS NOT NULL))
                   AS in_range
        FROM typed_pairs
        GROUP BY ALL
    ) USING (batch_id, line_number)
),
parsed_values AS (
    SELECT batch_id, line_number, measurement, time_ns, column_name, column_type, f, i, s, b
    FROM parsed JOIN typed_pairs USING (batch_id, line_number, measurement)
)
