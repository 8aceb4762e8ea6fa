-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH scores AS (
  SELECT model_version, actual, unnest(['comp1', 'comp2', 'comp3', 'comp4', 'none']) AS class_name,
         unnest([p_comp1, p_comp2, p_comp3, p_comp4, p_none]) AS score
  FROM score_log
), ranked AS (
  SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
  FROM scores WHERE actual IS NOT NULL AND NOT isnan(score)
  WINDOW w AS (PARTITION BY model_version, class_name ORDER BY score)
)
SELECT model_version, class_name,
       count(*) FILTER (actual = class_name) AS positives,
       count(*) FILTER (actual <> class_name) AS negatives,
       (sum(mean_rank) FILTER (actual = class_name) - positives * (positives + 1) / 2)
         / nullif(positives * negatives, 0) AS auc
FROM (SELECT DISTINCT model_version, class_name FROM scores)
LEFT JOIN ranked USING (model_version, class_name)
GROUP BY model_version, class_name
