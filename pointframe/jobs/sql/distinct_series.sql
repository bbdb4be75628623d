SELECT DISTINCT nullif(location, '') AS location, nullif(region, '') AS region,
       nullif(host, '') AS host
FROM temperatures
