-- uses: error_flags
SELECT machineid, mark AS datetime,
       sum(e1) OVER w AS error1count, sum(e2) OVER w AS error2count, sum(e3) OVER w AS error3count,
       sum(e4) OVER w AS error4count, sum(e5) OVER w AS error5count
FROM (
  SELECT machineid, time_bucket(INTERVAL 3 HOUR, datetime) + INTERVAL 3 HOUR AS mark,
         avg(error1) AS e1, avg(error2) AS e2, avg(error3) AS e3, avg(error4) AS e4,
         avg(error5) AS e5
  FROM error_flags GROUP BY machineid, datetime
  QUALIFY datetime = min(datetime) OVER (PARTITION BY machineid, mark)
)
WINDOW w AS (PARTITION BY machineid ORDER BY mark RANGE INTERVAL 69 HOUR PRECEDING)
QUALIFY count(*) OVER w = 24
