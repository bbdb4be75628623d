WITH {{units}},
pieces AS (
    SELECT coalesce(unit, 'unknown') AS unit, unnest(string_split(line, chr(10))) AS piece
    FROM raw_lines l LEFT JOIN units u ON l.time_unit IS NOT DISTINCT FROM u.time_unit
)
SELECT unnest(['plain', 'gzip']) AS form, unit, piece, count(*) AS copies
FROM pieces
WHERE piece <> ''
GROUP BY unit, piece
