WITH reports AS (
    SELECT pack_id, measured_at, date_trunc('hour', measured_at) AS hour, charge_percent
    FROM battery_readings
    WHERE pack_id <> '' AND isfinite(charge_percent)
)
SELECT pack_id, epoch_ns(hour) AS time_ns,
       avg(charge_percent) AS avg_percent, max(charge_percent) AS max_percent
FROM reports
WHERE hour + INTERVAL 2 HOURS <= (SELECT max(measured_at) FROM reports)
GROUP BY ALL
