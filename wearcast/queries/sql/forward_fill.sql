-- uses: duplicate_key_mean
SELECT machineid, datetime,
       last_value(volt IGNORE NULLS) OVER w AS volt,
       last_value(rotate IGNORE NULLS) OVER w AS rotate,
       last_value(pressure IGNORE NULLS) OVER w AS pressure,
       last_value(vibration IGNORE NULLS) OVER w AS vibration
FROM duplicate_key_mean
WINDOW w AS (PARTITION BY machineid ORDER BY datetime)
