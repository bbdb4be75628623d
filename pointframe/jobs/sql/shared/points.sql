-- The raw points with exact times, and one row per tag and field before and after cleaning.
points AS (
    WITH {{units}}
    SELECT point_id, batch_id, measurement, received_at, nanos IS NOT NULL AS unit_known,
           trunc(epoch)::HUGEINT * nanos AS wide_ns, TRY_CAST(wide_ns AS BIGINT) AS time_ns
    FROM raw_points p LEFT JOIN units u ON p.time_unit IS NOT DISTINCT FROM u.time_unit
),
listed_entries AS (
    SELECT point_id, true AS is_tag, place, e.key AS column_name, 'tag' AS column_type,
           NULL::DOUBLE AS f, NULL::BIGINT AS i, e.value AS s, NULL::BOOLEAN AS b
    FROM (SELECT point_id, unnest(tags) AS e, generate_subscripts(tags, 1) AS place FROM raw_points)
    UNION ALL
    SELECT point_id, false, place, e.key,
           CASE WHEN e.f IS NOT NULL THEN 'float' WHEN e.i IS NOT NULL THEN 'integer'
                WHEN e.s IS NOT NULL THEN 'string' WHEN e.b IS NOT NULL THEN 'boolean' END AS kind,
           e.f, if(kind = 'integer', e.i, NULL), if(kind = 'string', e.s, NULL),
           if(kind = 'boolean', e.b, NULL)
    FROM (
        SELECT point_id, unnest(fields) AS e, generate_subscripts(fields, 1) AS place
        FROM raw_points
    )
),
entries AS (
    SELECT * EXCLUDE (place),
           if(is_tag, coalesce(s, '') <> '', coalesce(isfinite(f), column_type IS NOT NULL)) AS kept
    FROM listed_entries
    WHERE column_name <> ''
    QUALIFY place = max(place) OVER (PARTITION BY point_id, is_tag, column_name)
),
writable AS (
    SELECT * FROM points
    WHERE measurement <> '' AND unit_known
      AND point_id IN (SELECT point_id FROM entries WHERE kept AND NOT is_tag)
),
writable_values AS (SELECT * FROM writable JOIN entries USING (point_id) WHERE kept)
