-- uses: roc_auc_by_class
SELECT v.model_version, v.baseline_version, own.auc, base.auc AS baseline_auc,
       own.auc IS NOT NULL AND (v.baseline_version IS NULL
         OR coalesce(round(own.auc, 9) > round(base.auc, 9), false)) AS passed
FROM model_versions v
LEFT JOIN roc_auc_by_class own ON own.model_version = v.model_version AND own.class_name = 'none'
LEFT JOIN roc_auc_by_class base
  ON base.model_version = v.baseline_version AND base.class_name = 'none'
