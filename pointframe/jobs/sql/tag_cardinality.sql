WITH {{points}}
SELECT measurement, column_name AS tag_key, sum(n)::BIGINT AS n_points, count(*) AS n_values,
       first(s ORDER BY n DESC, s) AS top_value, max(n) AS top_points,
       sum(n) / any_value(all_points) AS coverage
FROM (
    SELECT measurement, column_name, s, count(*) AS n FROM writable_values WHERE is_tag GROUP BY ALL
)
JOIN (SELECT measurement, count(*) AS all_points FROM writable GROUP BY ALL) USING (measurement)
GROUP BY 1, 2
