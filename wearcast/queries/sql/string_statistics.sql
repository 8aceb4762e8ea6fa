-- uses: _events
SELECT table_name, split, count(*) AS row_count, count(*) - count(category) AS missing,
       count(DISTINCT category) AS distinct_values, avg(length(category)) AS mean_length,
       first(category ORDER BY copies DESC, category) AS top_value, max(copies) AS top_count
FROM (
  SELECT *,
         CASE WHEN datetime < TIMESTAMP '2015-09-30 01:00:00' THEN 'train' ELSE 'eval' END AS split,
         count(category) OVER (PARTITION BY table_name, split, category) AS copies
  FROM _events
)
GROUP BY table_name, split
