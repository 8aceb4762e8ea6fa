SELECT model_version, actual, predicted, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, actual) AS actual_share
FROM score_log WHERE actual IS NOT NULL AND predicted IS NOT NULL
GROUP BY model_version, actual, predicted
