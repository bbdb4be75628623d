WITH {{points}}
SELECT point_id,
       CASE WHEN NOT unit_known THEN 'unknown_unit' WHEN wide_ns IS NULL THEN 'untimed'
            WHEN time_ns IS NULL THEN 'too_large' ELSE 'ok' END AS time_state,
       wide_ns::VARCHAR AS time_text, time_ns
FROM points
