-- uses: _encoded_features
SELECT fold, CASE WHEN datetime < train_end THEN 'train' ELSE 'test' END AS split, e.*
FROM (
  SELECT machineid, datetime, coalesce(COLUMNS(* EXCLUDE (machineid, datetime, failure)), 0),
         (dense_rank() OVER (ORDER BY failure) - 1)::INT AS label
  FROM _encoded_features
) e
JOIN cv_folds ON datetime < train_end OR (datetime >= test_start AND datetime < test_end)
