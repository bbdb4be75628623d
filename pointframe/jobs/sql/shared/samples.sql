-- Temperature samples, with the untimed ones timed at their arrival.
samples AS (
    SELECT * REPLACE (coalesce(time_ns, epoch_ns(received_at)) AS time_ns) FROM temperatures
)
