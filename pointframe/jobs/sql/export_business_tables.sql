WITH sources AS (
    SELECT 'orders' AS measurement, o_orderdate AS moment,
           ['o_orderpriority', 'o_orderstatus', 'o_orderkey', 'o_totalprice'] AS keys,
           [o_orderpriority, o_orderstatus] AS texts, o_orderkey AS whole,
           [NULL, NULL, NULL, o_totalprice] AS numbers
    FROM orders
    UNION ALL
    SELECT 'lineitem', l_shipdate,
           ['l_linestatus', 'l_returnflag', 'l_orderkey', 'l_extendedprice', 'l_quantity'],
           [l_linestatus, l_returnflag], l_orderkey, [NULL, NULL, NULL, l_extendedprice, l_quantity]
    FROM lineitem
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM sources),
to_encode AS (
    FROM (
        SELECT id, measurement, unnest(keys) AS column_name,
               unnest(['tag', 'tag', 'integer', 'float', 'float']) AS column_type,
               unnest(numbers) AS f, unnest([NULL, NULL, whole]) AS i, unnest(texts) AS s, NULL AS b
        FROM numbered
    )
    WHERE s <> '' OR i IS NOT NULL OR isfinite(f)
),
{{encoded}}
SELECT measurement, concat_ws(' ', untimed, epoch_us(moment)::HUGEINT * 1000) AS line,
       count(*) AS copies
FROM numbered JOIN encoded USING (id)
GROUP BY ALL
