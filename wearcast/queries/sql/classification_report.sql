-- uses: _class_metrics, version_metrics
SELECT model_version, 'class' AS kind, class_name, "precision", recall, f1, support
FROM _class_metrics
UNION ALL
SELECT model_version, 'macro', '*', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM _class_metrics GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted', '*', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM _class_metrics GROUP BY model_version
UNION ALL
SELECT model_version, 'accuracy', '*', accuracy, accuracy, accuracy, scored_rows
FROM version_metrics
