WITH floats AS (SELECT charge_percent AS f FROM battery_readings),
{{plain_floats}}
SELECT report_id,
       '{"charge_percent":' || coalesce(plain, 'null') || ',' || substr(json_object(
           'empty_cells', empty_cells, 'pack_id', pack_id, 'time', epoch_ns(measured_at),
           'total_cells', total_cells, 'vehicle', vehicle
       )::VARCHAR, 2) AS record
FROM battery_readings LEFT JOIN plain_floats ON shortest = charge_percent::VARCHAR
