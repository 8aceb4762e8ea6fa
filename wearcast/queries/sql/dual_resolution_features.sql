-- uses: telemetry_mean_3h, rolling_feature_set
SELECT * EXCLUDE (readings)
FROM telemetry_mean_3h FULL JOIN rolling_feature_set USING (machineid, datetime)
