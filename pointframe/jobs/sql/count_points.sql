WITH {{points}}
SELECT nullif(measurement, '') AS measurement,
       count(DISTINCT point_id) AS n_points,
       count(*) FILTER (is_tag AND NOT kept) AS dropped_tags,
       count(*) FILTER (NOT is_tag AND NOT kept) AS dropped_fields,
       count(*) FILTER (NOT is_tag AND kept) AS kept_fields,
       n_points - count(DISTINCT point_id) FILTER (NOT is_tag AND kept) AS n_without_fields,
       count(DISTINCT point_id) FILTER (point_id IN (SELECT point_id FROM writable)) AS n_writable
FROM points LEFT JOIN entries USING (point_id)
GROUP BY 1
