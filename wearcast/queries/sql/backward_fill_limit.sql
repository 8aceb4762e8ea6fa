-- uses: duplicate_key_mean
SELECT machineid, datetime,
       first_value(volt IGNORE NULLS) OVER w AS volt,
       first_value(rotate IGNORE NULLS) OVER w AS rotate,
       first_value(pressure IGNORE NULLS) OVER w AS pressure,
       first_value(vibration IGNORE NULLS) OVER w AS vibration
FROM duplicate_key_mean
WINDOW w AS (PARTITION BY machineid ORDER BY datetime ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
