-- uses: telemetry_features
SELECT machineid, datetime, model,
       CASE WHEN list_contains(levels, model) THEN 'model_' || model END AS hot_column,
       [(model IS NOT DISTINCT FROM one)::INT FOR one IN levels] AS model_flags
FROM telemetry_features LEFT JOIN machines USING (machineid), (
  SELECT coalesce(list(DISTINCT model ORDER BY model), []) AS levels
  FROM telemetry_features JOIN machines USING (machineid)
  WHERE datetime < TIMESTAMP '2015-07-31 01:00:00' AND model IS NOT NULL
)
