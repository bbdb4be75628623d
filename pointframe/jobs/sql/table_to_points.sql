SELECT event_id, 'events' AS measurement,
       TRY_CAST(epoch_us(ts)::HUGEINT * 1000 AS BIGINT) AS time_ns,
       unnest(['event_type', 'user_id', 'event_id', 'value', 'props']) AS column_name,
       unnest(['tag', 'tag', 'integer', 'float', 'string']) AS column_type,
       unnest([NULL, NULL, NULL, value, NULL]) AS f,
       unnest([NULL, NULL, event_id, NULL, NULL]) AS i,
       unnest([event_type, user_id::VARCHAR, NULL, NULL, props]) AS s
FROM events
