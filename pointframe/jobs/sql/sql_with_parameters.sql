SELECT sample_id, time_ns, location, host, value
FROM temperatures
WHERE location = 'dorn hollow' AND isfinite(value) AND value >= 21.5
  AND time_ns > 1741392000000000000 AND host <> ''
