-- uses: _sensor_values
WITH baseline AS (
  SELECT sensor, list(reading ORDER BY reading) AS sorted
  FROM _sensor_values WHERE reading IS NOT NULL AND delivered < DATE '2015-08-01' GROUP BY sensor
), deciles AS (
  SELECT sensor, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM baseline
), counts AS (
  SELECT sensor, len([edge FOR edge IN edges IF edge < reading]) AS bin, count(*) AS n,
         CASE WHEN delivered >= DATE '2015-08-01' THEN date_trunc('month', delivered)::DATE END
           AS month_of
  FROM _sensor_values LEFT JOIN deciles USING (sensor) WHERE reading IS NOT NULL GROUP BY ALL
), sides AS (
  SELECT sensor, batch_month, bin,
         coalesce(sum(n) FILTER (month_of IS NULL), 0) AS earlier,
         coalesce(sum(n) FILTER (month_of = batch_month), 0) AS later,
         abs(later / sum(later) OVER w - earlier / nullif(sum(earlier) OVER w, 0)) AS change
  FROM counts JOIN (SELECT DISTINCT sensor, month_of AS batch_month FROM counts) USING (sensor)
  WHERE batch_month IS NOT NULL GROUP BY sensor, batch_month, bin
  WINDOW w AS (PARTITION BY sensor, batch_month)
)
SELECT sensor, batch_month, sum(earlier)::BIGINT AS baseline_values,
       sum(later)::BIGINT AS batch_values, max(change) AS distance,
       coalesce(round(distance, 9) > 0.1, false) AS drifted
FROM sides GROUP BY sensor, batch_month
