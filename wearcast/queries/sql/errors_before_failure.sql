SELECT failure, errorid, count(*) AS cases, count(*) FILTER (errors > 0) AS cases_with_error,
       sum(errors)::BIGINT AS error_rows, avg((errors > 0)::INT) AS case_share
FROM (
  SELECT c.*, count(e.errorid) AS errors
  FROM (
    SELECT DISTINCT machineid, datetime, failure,
           unnest(['error1', 'error2', 'error3', 'error4', 'error5']) AS errorid
    FROM failures WHERE failure IS NOT NULL
  ) c
  LEFT JOIN machine_errors e ON e.machineid = c.machineid AND e.errorid = c.errorid
    AND e.datetime >= c.datetime - INTERVAL 72 HOUR AND e.datetime < c.datetime
  GROUP BY ALL
)
GROUP BY failure, errorid
