-- uses: evaluate_and_bless, roc_auc_gate
SELECT model_version, trained_at, model_path,
       row_number() OVER (ORDER BY trained_at, model_version) AS release_no,
       release_no = count(*) OVER () AS is_latest
FROM model_versions
WHERE model_version IN (SELECT model_version FROM roc_auc_gate WHERE passed)
  AND model_version NOT IN (SELECT model_version FROM evaluate_and_bless WHERE NOT passed)
