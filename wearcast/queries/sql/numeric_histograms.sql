-- uses: _sensor_values
SELECT split, sensor AS column_name, bin_no::INT AS bin_no, lo, hi,
       count(*) FILTER (bin_no = CASE WHEN hi = lo THEN 0
         ELSE least(floor(10 * (reading - lo) / (hi - lo)), 9) END) AS value_count
FROM (
  SELECT *, min(reading) OVER w AS lo, max(reading) OVER w AS hi
  FROM _sensor_values WHERE reading IS NOT NULL
  WINDOW w AS (PARTITION BY split, sensor)
), range(10) AS bins(bin_no)
GROUP BY ALL
