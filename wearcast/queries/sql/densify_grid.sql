-- uses: resample_first, telemetry_mean_3h
SELECT machineid, datetime, volt, rotate, pressure, vibration, coalesce(readings, 0) AS readings
FROM (
  SELECT machineid,
         unnest(generate_series(min(datetime), max(datetime), INTERVAL 3 HOUR)) AS datetime
  FROM resample_first GROUP BY machineid
)
LEFT JOIN resample_first USING (machineid, datetime)
LEFT JOIN telemetry_mean_3h USING (machineid, datetime)
