WITH {{samples}}
SELECT DISTINCT sample_id, time_ns, location, region, host, value FROM samples
