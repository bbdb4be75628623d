SELECT pack_id, report_id, epoch_ns(measured_at) AS time_ns, vehicle, charge_percent
FROM battery_readings
WHERE pack_id <> '' AND isfinite(charge_percent)
QUALIFY row_number() OVER (PARTITION BY pack_id ORDER BY measured_at DESC, report_id DESC) = 1
