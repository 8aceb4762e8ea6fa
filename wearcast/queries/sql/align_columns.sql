-- uses: telemetry_features
SELECT fold, 'model_' || model AS column_name,
       (row_number() OVER (PARTITION BY fold ORDER BY model) - 1)::INT AS column_no,
       count(*) FILTER (datetime < train_end) AS train_ones,
       count(*) FILTER (datetime >= test_start) AS test_ones
FROM telemetry_features JOIN machines USING (machineid)
JOIN cv_folds ON datetime < train_end OR (datetime >= test_start AND datetime < test_end)
WHERE model IS NOT NULL GROUP BY fold, model
