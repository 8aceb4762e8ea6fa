-- uses: telemetry_features
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS sd,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (
  SELECT unnest(['voltmean_24h', 'rotatemean_24h', 'pressuremean_24h', 'vibrationmean_24h',
                 'voltsd_24h', 'rotatesd_24h', 'pressuresd_24h', 'vibrationsd_24h']) AS column_name
)
LEFT JOIN (FROM telemetry_features UNPIVOT (v FOR column_name IN (COLUMNS('_24h$'))))
  USING (column_name)
GROUP BY column_name
