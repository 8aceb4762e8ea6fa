-- uses: labeled_features
SELECT 'train' AS split, * FROM labeled_features WHERE datetime < TIMESTAMP '2015-09-30 01:00:00'
UNION ALL
SELECT 'eval', * FROM labeled_features WHERE datetime >= TIMESTAMP '2015-10-01 01:00:00'
