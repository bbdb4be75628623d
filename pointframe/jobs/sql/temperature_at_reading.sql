WITH {{samples}},
readings AS (
    SELECT DISTINCT reading_id, time_ns, nullif(location, '') AS location
    FROM sensor_readings LEFT JOIN sensors USING (sensor_id)
),
candidates AS (
    SELECT location, time_ns, max(sample_id) AS id, arg_max(value, sample_id) AS value
    FROM samples s
    WHERE isfinite(s.value)
    GROUP BY location, time_ns
),
matched AS (
    SELECT r.*, if(c.time_ns::HUGEINT + 21600000000000 >= r.time_ns, c, NULL) AS latest
    FROM readings r ASOF LEFT JOIN candidates c ON c.location = r.location AND r.time_ns >= c.time_ns
)
SELECT reading_id, time_ns, location, latest.id AS sample_id, latest.time_ns AS sample_time_ns,
       latest.value AS temperature
FROM matched
