-- uses: duplicate_key_mean
SELECT machineid, datetime,
       list_avg(v) AS volt_mean, list_avg(r) AS rotate_mean,
       list_avg(p) AS pressure_mean, list_avg(b) AS vibration_mean,
       list_stddev_samp(v) AS volt_sd, list_stddev_samp(r) AS rotate_sd,
       list_stddev_samp(p) AS pressure_sd, list_stddev_samp(b) AS vibration_sd,
       list_sum(v) AS volt_sum, list_sum(r) AS rotate_sum,
       list_sum(p) AS pressure_sum, list_sum(b) AS vibration_sum
FROM (
  SELECT machineid, datetime,
         CASE WHEN count(volt) OVER w = 24 THEN list(volt) OVER w END AS v,
         CASE WHEN count(rotate) OVER w = 24 THEN list(rotate) OVER w END AS r,
         CASE WHEN count(pressure) OVER w = 24 THEN list(pressure) OVER w END AS p,
         CASE WHEN count(vibration) OVER w = 24 THEN list(vibration) OVER w END AS b
  FROM duplicate_key_mean
  WINDOW w AS (PARTITION BY machineid ORDER BY datetime ROWS 23 PRECEDING)
)
