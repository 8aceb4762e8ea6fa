-- uses: _class_metrics
SELECT model_version, sum(support)::BIGINT AS scored_rows, sum(hits) / sum(support) AS accuracy,
       sum(f1 * support) / sum(support) AS f1_weighted, avg(f1) AS f1_macro
FROM _class_metrics GROUP BY model_version
