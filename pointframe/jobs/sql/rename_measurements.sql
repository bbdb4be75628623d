WITH {{points}}
SELECT point_id,
       CASE p.measurement
           WHEN 'app log' THEN 'logs' WHEN 'Lab/Rig-1' THEN 'lab/rig-1'
           WHEN 'lab/rig-1' THEN 'lab/rig-old' ELSE nullif(p.measurement, '')
       END AS measurement,
       CASE WHEN p.measurement IN ('app log', 'Lab/Rig-1', 'lab/rig-1') THEN 'renamed'
            WHEN p.measurement <> '' THEN 'kept' ELSE 'unnamed' END AS outcome,
       count(*) FILTER (is_tag)::INT AS n_tags,
       count(*) FILTER (NOT is_tag)::INT AS n_fields
FROM points p LEFT JOIN entries USING (point_id)
GROUP BY point_id, p.measurement
