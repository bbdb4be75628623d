"""Independent DuckDB SQL reference implementations of two corpus jobs, over the same input tables."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REMOVE_BOILERPLATE_SQL = """
WITH pages AS (
    SELECT doc_id, source, text, string_split(coalesce(text, ''), chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS n_pages
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT doc_id, source, n_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_with_line,
           bare <> '' AND n_with_line >= 3 AND n_with_line / n_pages > 0.02 AS goes
    FROM lines
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS kept,
           count(*) FILTER (goes) AS n_dropped
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN kept END AS text,
       CASE WHEN pages.text <> '' THEN len(lines) ELSE 0 END::INT AS n_lines, n_dropped::INT AS n_dropped
FROM pages JOIN rebuilt USING (doc_id)
"""
