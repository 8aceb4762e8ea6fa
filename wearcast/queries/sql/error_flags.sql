SELECT machineid, datetime,
       (errorid IS NOT DISTINCT FROM 'error1')::DOUBLE AS error1,
       (errorid IS NOT DISTINCT FROM 'error2')::DOUBLE AS error2,
       (errorid IS NOT DISTINCT FROM 'error3')::DOUBLE AS error3,
       (errorid IS NOT DISTINCT FROM 'error4')::DOUBLE AS error4,
       (errorid IS NOT DISTINCT FROM 'error5')::DOUBLE AS error5
FROM telemetry LEFT JOIN machine_errors USING (machineid, datetime)
