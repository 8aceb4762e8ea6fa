-- uses: rolling_error_counts
SELECT k.machineid, k.datetime,
       count(*) FILTER (errorid = 'error1') AS error1total,
       count(*) FILTER (errorid = 'error2') AS error2total,
       count(*) FILTER (errorid = 'error3') AS error3total,
       count(*) FILTER (errorid = 'error4') AS error4total,
       count(*) FILTER (errorid = 'error5') AS error5total
FROM rolling_error_counts k
LEFT JOIN machine_errors e ON e.machineid = k.machineid
  AND e.datetime >= k.datetime - INTERVAL 72 HOUR AND e.datetime < k.datetime
GROUP BY 1, 2
