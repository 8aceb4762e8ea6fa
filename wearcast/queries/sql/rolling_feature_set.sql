-- uses: duplicate_key_mean
SELECT machineid, mark AS datetime,
       avg(volt) OVER w AS voltmean_1d,
       CASE WHEN count(rotate) OVER w = 24 THEN avg(rotate) OVER w END AS rotatemean_1d,
       CASE WHEN count(pressure) OVER w = 24 THEN avg(pressure) OVER w END AS pressuremean_1d,
       CASE WHEN count(vibration) OVER w = 24 THEN avg(vibration) OVER w END AS vibrationmean_1d
FROM (
  SELECT machineid, date_trunc('hour', datetime) + INTERVAL 1 HOUR AS mark,
         arg_min(volt, datetime) AS volt, arg_min(rotate, datetime) AS rotate,
         arg_min(pressure, datetime) AS pressure, arg_min(vibration, datetime) AS vibration
  FROM duplicate_key_mean GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY machineid ORDER BY mark RANGE INTERVAL 23 HOUR PRECEDING)
QUALIFY count(volt) OVER w = 24
