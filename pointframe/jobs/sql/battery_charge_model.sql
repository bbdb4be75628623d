WITH reports AS (
    SELECT DISTINCT report_id, total_cells, empty_cells / total_cells AS share, charge_percent
    FROM battery_readings
    WHERE total_cells > 0 AND empty_cells IS NOT NULL
),
fitted AS (
    SELECT total_cells, count(*) AS n_train,
           if(count(DISTINCT share) > 1, regr_slope(charge_percent, share), NULL) AS slope,
           if(count(DISTINCT share) > 1, regr_intercept(charge_percent, share), NULL) AS intercept
    FROM reports
    WHERE isfinite(charge_percent)
    GROUP BY total_cells
)
SELECT report_id, total_cells, coalesce(n_train, 0) AS n_train, slope, intercept,
       intercept + slope * share AS estimated_percent
FROM reports LEFT JOIN fitted USING (total_cells)
WHERE NOT coalesce(isfinite(charge_percent), false)
