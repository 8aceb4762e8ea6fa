WITH dated AS (
  SELECT *, datetime::DATE AS score_date,
         datetime::DATE < min(datetime::DATE) OVER (PARTITION BY model_version) + 7 AS early
  FROM score_log
), sides AS (
  SELECT *, unnest([actual, predicted]) AS class_name
  FROM dated WHERE actual IS NOT NULL AND predicted IS NOT NULL
), daily AS (
  SELECT model_version, score_date, avg(f1) AS f1_macro
  FROM (
    SELECT model_version, score_date, class_name, avg((actual = predicted)::INT) AS f1
    FROM sides GROUP BY ALL
  )
  GROUP BY ALL
), baselines AS (
  SELECT model_version, avg(f1) AS baseline_f1
  FROM (
    SELECT model_version, class_name, avg((actual = predicted)::INT) AS f1
    FROM sides WHERE early GROUP BY ALL
  )
  GROUP BY ALL
)
SELECT model_version, score_date, count(*) AS row_count,
       count(*) FILTER (predicted <> 'none') AS alerts, count(actual = predicted) AS scored_rows,
       avg((actual = predicted)::INT) AS accuracy, f1_macro, baseline_f1,
       coalesce(NOT early AND round(baseline_f1 - f1_macro, 9) > 0.1, false) AS drifted
FROM dated
LEFT JOIN daily USING (model_version, score_date)
LEFT JOIN baselines USING (model_version)
GROUP BY ALL
