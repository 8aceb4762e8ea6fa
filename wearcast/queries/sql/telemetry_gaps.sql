-- uses: densify_grid
SELECT machineid, sensor, min(datetime) AS first_mark, max(datetime) AS last_mark,
       count(*) AS buckets
FROM (
  SELECT *, datetime - INTERVAL 3 HOUR
              * row_number() OVER (PARTITION BY machineid, sensor ORDER BY datetime) AS run
  FROM densify_grid UNPIVOT INCLUDE NULLS (v FOR sensor IN (volt, rotate, pressure, vibration))
  WHERE v IS NULL
)
GROUP BY machineid, sensor, run
