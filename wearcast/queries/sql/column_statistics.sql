-- uses: _sensor_values
SELECT split, sensor AS column_name, count(*) AS row_count, count(*) - count(reading) AS missing,
       count(*) FILTER (reading = 0) AS zeros, avg(reading) AS mean, stddev_samp(reading) AS sd,
       min(reading) AS min_value, median(reading) AS median, max(reading) AS max_value
FROM _sensor_values GROUP BY split, sensor
