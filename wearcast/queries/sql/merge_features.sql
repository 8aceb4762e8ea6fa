-- uses: telemetry_features, rolling_error_counts, days_since_replacement
SELECT * FROM telemetry_features
LEFT JOIN rolling_error_counts USING (machineid, datetime)
LEFT JOIN days_since_replacement USING (machineid, datetime)
LEFT JOIN machines USING (machineid)
