-- The readings with NaN as null and the 3-hour mark that closes their bucket.
SELECT machineid, datetime, delivered,
       time_bucket(INTERVAL 3 HOUR, datetime) + INTERVAL 3 HOUR AS mark,
       CASE WHEN NOT isnan(volt) THEN volt END AS volt,
       CASE WHEN NOT isnan(rotate) THEN rotate END AS rotate,
       CASE WHEN NOT isnan(pressure) THEN pressure END AS pressure,
       CASE WHEN NOT isnan(vibration) THEN vibration END AS vibration
FROM telemetry
