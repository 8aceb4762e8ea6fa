-- uses: _readings
SELECT machineid, datetime, avg(volt) AS volt, avg(rotate) AS rotate, avg(pressure) AS pressure,
       avg(vibration) AS vibration, count(*) AS readings
FROM _readings GROUP BY machineid, datetime
