SELECT stat_id, unit, avg_value, max_value, time_ns
FROM unit_stats
WHERE time_ns >= epoch_ns(TIMESTAMP '2025-03-14 23:00:00')
