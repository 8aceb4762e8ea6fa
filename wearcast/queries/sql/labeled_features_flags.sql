-- uses: telemetry_features, error_flags, replacement_flags, failure_labels
SELECT * FROM telemetry_features
LEFT JOIN (SELECT machineid, datetime, max(COLUMNS('^error')) FROM error_flags GROUP BY 1, 2)
  USING (machineid, datetime)
LEFT JOIN (SELECT machineid, datetime, max(COLUMNS('^comp')) FROM replacement_flags GROUP BY 1, 2)
  USING (machineid, datetime)
LEFT JOIN machines USING (machineid)
JOIN failure_labels USING (machineid, datetime)
