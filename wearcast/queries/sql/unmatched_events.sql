-- uses: _readings, telemetry_features
SELECT table_name, machineid, datetime, reason, count(*) AS event_count
FROM (
  SELECT 'machine_errors' AS table_name, machineid, datetime, CASE
    WHEN NOT EXISTS (FROM _readings r WHERE r.machineid = e.machineid AND r.datetime = e.datetime)
      THEN 'no_reading'
    WHEN EXISTS (
      FROM _readings r WHERE r.machineid = e.machineid AND r.datetime < e.datetime
        AND r.mark = time_bucket(INTERVAL 3 HOUR, e.datetime) + INTERVAL 3 HOUR
    ) THEN 'not_sampled' END AS reason
  FROM machine_errors e
  UNION ALL
  SELECT 'failures', machineid, datetime, CASE
    WHEN datetime <> time_bucket(INTERVAL 3 HOUR, datetime) THEN 'off_grid'
    WHEN voltmean_24h IS NULL THEN 'no_feature_row' END
  FROM failures LEFT JOIN telemetry_features USING (machineid, datetime)
)
WHERE reason IS NOT NULL GROUP BY ALL
