-- uses: _sensor_values
SELECT delivered, sensor, count(*) AS row_count, count(*) - count(reading) AS missing,
       count(*) FILTER (reading < min_value OR reading > max_value) AS out_of_range,
       out_of_range = 0 AND (missing = 0 OR bool_or(required) IS NOT TRUE) AS passed
FROM _sensor_values LEFT JOIN stored_schema ON feed = 'telemetry' AND column_name = sensor
GROUP BY delivered, sensor
