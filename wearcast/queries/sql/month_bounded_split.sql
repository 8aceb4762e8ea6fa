-- uses: label_encode
SELECT *, row_count / nullif(sum(row_count) OVER (PARTITION BY fold, split), 0) AS class_share
FROM (
  SELECT fold::BIGINT AS fold, split, failure, label, month_end,
         count(*) FILTER (CASE split WHEN 'train' THEN datetime < train_end
           ELSE datetime >= train_end + INTERVAL 1 DAY AND datetime < month_end END) AS row_count
  FROM label_encode, (VALUES ('train'), ('test')) AS sides(split), (VALUES
    (1, TIMESTAMP '2015-07-31 01:00:00', TIMESTAMP '2015-09-01 01:00:00'),
    (2, TIMESTAMP '2015-08-31 01:00:00', TIMESTAMP '2015-10-01 01:00:00'),
    (3, TIMESTAMP '2015-09-30 01:00:00', TIMESTAMP '2015-11-01 01:00:00')
  ) AS folds(fold, train_end, month_end)
  GROUP BY ALL
)
