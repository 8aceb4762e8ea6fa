-- uses: resample_first
SELECT machineid, datetime,
       avg(volt) OVER w AS voltmean_24h, avg(rotate) OVER w AS rotatemean_24h,
       avg(pressure) OVER w AS pressuremean_24h, avg(vibration) OVER w AS vibrationmean_24h,
       stddev_samp(volt) OVER w AS voltsd_24h, stddev_samp(rotate) OVER w AS rotatesd_24h,
       stddev_samp(pressure) OVER w AS pressuresd_24h,
       stddev_samp(vibration) OVER w AS vibrationsd_24h
FROM resample_first
WINDOW w AS (PARTITION BY machineid ORDER BY datetime RANGE INTERVAL 69 HOUR PRECEDING)
QUALIFY count(volt + rotate + pressure + vibration) OVER w = 24
