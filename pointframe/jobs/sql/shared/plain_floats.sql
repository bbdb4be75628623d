-- The canonical text of each finite number f in the table floats.
plain_floats AS (
    SELECT shortest,
           CASE WHEN exponent IS NULL THEN shortest
                WHEN exponent < 0 THEN sign || '0.' || repeat('0', -exponent - 1) || digits
                ELSE sign || rpad(digits, exponent + 1, '0') || '.'
                     || coalesce(nullif(digits[exponent + 2:], ''), '0')
           END AS plain
    FROM (
        SELECT DISTINCT f::VARCHAR AS shortest, if(f < 0, '-', '') AS sign,
               regexp_replace(split_part(shortest, 'e', 1), '[-.]', '', 'g') AS digits,
               TRY_CAST(split_part(shortest, 'e', 2) AS INT) AS exponent
        FROM floats
        WHERE isfinite(f)
    )
)
