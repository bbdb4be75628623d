SELECT batch_id, chunk_no, min(line_number) AS first_line_number, count(*) AS n_lines,
       string_agg(line, chr(10) ORDER BY line_number) AS body
FROM (
    SELECT *, (row_number() OVER (PARTITION BY batch_id ORDER BY line_number) + 99) // 100 AS chunk_no
    FROM raw_lines
    WHERE line <> ''
)
GROUP BY batch_id, chunk_no
