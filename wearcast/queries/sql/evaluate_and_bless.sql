-- uses: _class_metrics, version_metrics
SELECT *, bool_and(passed) OVER (PARTITION BY model_version) AS blessed
FROM (
  SELECT v.model_version, gate_name,
         CASE WHEN g.class_name IS NULL
           THEN CASE metric WHEN 'accuracy' THEN accuracy WHEN 'f1_weighted' THEN f1_weighted
                            WHEN 'f1_macro' THEN f1_macro END
           ELSE CASE metric WHEN 'precision' THEN "precision" WHEN 'recall' THEN recall
                            WHEN 'f1' THEN f1 END
         END AS metric_value,
         lower_bound, coalesce(round(metric_value, 9) >= lower_bound, false) AS passed
  FROM model_versions v JOIN quality_gates g ON true
  LEFT JOIN version_metrics m ON m.model_version = v.model_version
  LEFT JOIN _class_metrics c ON c.model_version = v.model_version AND c.class_name = g.class_name
)
