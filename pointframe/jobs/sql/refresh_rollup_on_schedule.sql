WITH runs (run_no, moment, lower_bound) AS (
    VALUES (1, TIMESTAMP '2025-03-14 23:02:00', TIMESTAMP '2025-03-14 22:00:00'),
           (2, TIMESTAMP '2025-03-14 23:31:00', TIMESTAMP '2025-03-14 22:30:00'),
           (3, TIMESTAMP '2025-03-15 00:00:00', TIMESTAMP '2025-03-14 23:00:00')
),
written AS (
    SELECT time_ns - time_ns % 300000000000 AS time_ns, count(*) AS n_rows,
           avg(avg_value) FILTER (isfinite(avg_value)) AS avg_value,
           max(max_value) FILTER (isfinite(max_value)) AS max_value, run_no
    FROM unit_stats s JOIN runs ON received_at < moment AND s.time_ns >= epoch_ns(lower_bound)
    WHERE isfinite(s.avg_value) OR isfinite(s.max_value)
    GROUP BY 1, run_no
)
SELECT * FROM written QUALIFY run_no = max(run_no) OVER (PARTITION BY time_ns)
