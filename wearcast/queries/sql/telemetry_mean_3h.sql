-- uses: _readings
SELECT machineid, mark AS datetime, avg(volt) AS voltmean_3h, avg(rotate) AS rotatemean_3h,
       avg(pressure) AS pressuremean_3h, avg(vibration) AS vibrationmean_3h, count(*) AS readings
FROM _readings GROUP BY machineid, mark
