WITH {{points}},
seen AS (
    SELECT *, min(write_day) OVER (PARTITION BY measurement, series) AS first_day
    FROM (
        SELECT point_id, measurement, received_at::DATE AS write_day,
               coalesce(list([column_name, s] ORDER BY column_name) FILTER (is_tag), []) AS series
        FROM writable_values
        GROUP BY ALL
    )
)
SELECT measurement, write_day, count(*) AS n_points, count(DISTINCT series) AS active_series,
       count(DISTINCT series) FILTER (write_day = first_day) AS new_series,
       sum(new_series) OVER (PARTITION BY measurement ORDER BY write_day)::BIGINT AS total_series
FROM seen
GROUP BY measurement, write_day
