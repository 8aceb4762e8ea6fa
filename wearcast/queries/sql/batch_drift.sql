-- uses: _events
WITH counts AS (
  SELECT table_name, category, count(*) AS n,
         CASE WHEN delivered >= DATE '2015-08-01' THEN date_trunc('month', delivered)::DATE END
           AS month_of
  FROM _events WHERE category IS NOT NULL GROUP BY ALL
), sides AS (
  SELECT table_name, batch_month, category,
         coalesce(sum(n) FILTER (month_of IS NULL), 0) AS earlier,
         coalesce(sum(n) FILTER (month_of = batch_month), 0) AS later,
         abs(later / sum(later) OVER w - earlier / nullif(sum(earlier) OVER w, 0)) AS change
  FROM counts
  JOIN (SELECT DISTINCT table_name, month_of AS batch_month FROM counts) USING (table_name)
  WHERE batch_month IS NOT NULL GROUP BY table_name, batch_month, category
  WINDOW w AS (PARTITION BY table_name, batch_month)
)
SELECT table_name, batch_month, sum(earlier)::BIGINT AS baseline_values,
       sum(later)::BIGINT AS batch_values, max(change) AS distance,
       coalesce(round(distance, 9) > 0.1, false) AS drifted
FROM sides GROUP BY table_name, batch_month
