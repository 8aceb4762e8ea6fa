-- uses: labeled_features
SELECT failure, feature, count(*) AS row_count, count(*) - count(v) AS missing, avg(v) AS mean,
       stddev_samp(v) AS sd
FROM (SELECT * EXCLUDE (machineid, datetime, model) FROM labeled_features)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (failure))))
GROUP BY failure, feature
