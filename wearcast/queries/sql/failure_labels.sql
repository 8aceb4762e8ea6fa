-- uses: telemetry_features
SELECT machineid, datetime, coalesce(first_value(own IGNORE NULLS) OVER w, 'none') AS failure
FROM telemetry_features
LEFT JOIN (SELECT machineid, datetime, min(failure) AS own FROM failures GROUP BY 1, 2)
  USING (machineid, datetime)
WINDOW w AS (PARTITION BY machineid ORDER BY datetime ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
