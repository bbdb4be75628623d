WITH {{samples}},
means AS (
    SELECT location, time_ns - time_ns % 3600000000000 AS hour_ns, count(*) AS n, avg(value) AS mean
    FROM samples
    WHERE isfinite(value) AND location <> ''
      AND time_ns >= epoch_ns(TIMESTAMP '2025-03-01') AND time_ns < epoch_ns(TIMESTAMP '2025-03-15')
    GROUP BY 1, 2
),
grid AS (
    SELECT location, epoch_ns(TIMESTAMP '2025-03-01') + unnest(range(336)) * 3600000000000 AS time_ns
    FROM (SELECT DISTINCT location FROM means)
)
SELECT g.location, time_ns, if(p.hour_ns = time_ns, p.n, 0) AS n_values,
       if(p.hour_ns = time_ns, p.mean, NULL) AS mean_value, p.mean AS previous_fill,
       if(p.hour_ns = time_ns, p.mean,
          p.mean + (n.mean - p.mean) * (time_ns - p.hour_ns) / (n.hour_ns - p.hour_ns))
           AS linear_fill
FROM grid g
ASOF LEFT JOIN means p ON p.location = g.location AND time_ns >= p.hour_ns
ASOF LEFT JOIN means n ON n.location = g.location AND time_ns <= n.hour_ns
