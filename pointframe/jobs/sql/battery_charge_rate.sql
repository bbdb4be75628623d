SELECT pack_id, time_ns, lag(time_ns) OVER pack AS previous_time_ns,
       charge - lag(charge) OVER pack AS charge_change,
       charge_change / ((time_ns - previous_time_ns) / 3600e9) AS change_per_hour
FROM (
    SELECT pack_id, epoch_ns(measured_at) AS time_ns, arg_max(charge_percent, report_id) AS charge
    FROM battery_readings
    WHERE pack_id <> '' AND isfinite(charge_percent)
    GROUP BY ALL
)
WINDOW pack AS (PARTITION BY pack_id ORDER BY time_ns)
QUALIFY previous_time_ns IS NOT NULL
