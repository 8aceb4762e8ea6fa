-- uses: _readings, csv_load_tables
SELECT machineid, datetime, avg(volt) AS volt, avg(rotate) AS rotate, avg(pressure) AS pressure,
       avg(vibration) AS vibration, count(*) - count(file_id) AS stored_readings,
       count(file_id) AS arrived_readings
FROM (FROM _readings UNION ALL BY NAME FROM csv_load_tables WHERE feed = 'telemetry')
GROUP BY machineid, datetime
