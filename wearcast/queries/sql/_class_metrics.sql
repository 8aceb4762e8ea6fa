-- Per version and class that occurs as an outcome or as a prediction.
SELECT *, coalesce(hits / nullif(chosen, 0), 0) AS "precision",
       coalesce(hits / nullif(support, 0), 0) AS recall, 2 * hits / (support + chosen) AS f1
FROM (
  SELECT model_version, class_name, count(*) FILTER (actual = class_name) AS support,
         count(*) FILTER (predicted = class_name) AS chosen,
         count(*) FILTER (actual = predicted) AS hits
  FROM (
    SELECT *, unnest(list_distinct([actual, predicted])) AS class_name
    FROM score_log WHERE actual IS NOT NULL AND predicted IS NOT NULL
  )
  GROUP BY ALL
)
