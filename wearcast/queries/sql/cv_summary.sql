-- uses: version_metrics
SELECT run_name, count(accuracy) AS folds, coalesce(sum(scored_rows), 0)::BIGINT AS scored_rows,
       avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy,
       avg(f1_weighted) AS mean_f1_weighted, avg(f1_macro) AS mean_f1_macro
FROM model_versions LEFT JOIN version_metrics USING (model_version) GROUP BY run_name
