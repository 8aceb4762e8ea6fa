-- uses: _sensor_values
SELECT sensor AS column_name, count(reading) AS value_count, avg(reading) AS mean,
       stddev_samp(reading) AS sd, min(reading) AS min_value, quantile_cont(reading, 0.25) AS q25,
       quantile_cont(reading, 0.5) AS q50, quantile_cont(reading, 0.75) AS q75,
       max(reading) AS max_value
FROM (SELECT unnest(['volt', 'rotate', 'pressure', 'vibration']) AS sensor)
LEFT JOIN _sensor_values USING (sensor)
GROUP BY sensor
