-- uses: _readings, labeled_features
WITH old_marks AS (
  SELECT machineid, mark AS datetime
  FROM _readings WHERE delivered < DATE '2015-10-01'
  GROUP BY machineid, mark
  HAVING least(count(volt), count(rotate), count(pressure), count(vibration)) > 0
  QUALIFY count(*) OVER (PARTITION BY machineid ORDER BY mark RANGE INTERVAL 69 HOUR PRECEDING) = 24
), old_failures AS (
  SELECT machineid, datetime, min(failure) AS own
  FROM failures WHERE delivered < DATE '2015-10-01' GROUP BY 1, 2
), old_labels AS (
  SELECT machineid, datetime, coalesce(first_value(own IGNORE NULLS) OVER w, 'none') AS old_failure
  FROM old_marks LEFT JOIN old_failures USING (machineid, datetime)
  WINDOW w AS (PARTITION BY machineid ORDER BY datetime ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
)
SELECT * FROM labeled_features LEFT JOIN old_labels USING (machineid, datetime)
