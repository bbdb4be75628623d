WITH {{samples}},
stored AS (SELECT time_ns, nullif(location, '') AS location, value FROM samples WHERE isfinite(value)),
reports AS (
    SELECT 'latest' AS report, * FROM stored
    UNION ALL
    SELECT 'latest_at_location', * FROM stored WHERE location = 'kelvara'
    UNION ALL
    SELECT 'daily_mean', time_ns - (time_ns % 86400000000000 + 86400000000000) % 86400000000000,
           NULL, avg(value)
    FROM stored
    GROUP BY 2
)
SELECT report,
       row_number() OVER (
           PARTITION BY report ORDER BY time_ns DESC, location NULLS FIRST, value
       )::INT AS row_no,
       time_ns, location, value
FROM reports
QUALIFY row_no <= 10
