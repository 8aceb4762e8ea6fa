-- uses: duplicate_key_mean
SELECT machineid, time_bucket(INTERVAL 3 HOUR, i.datetime) + INTERVAL 3 HOUR AS datetime,
       arg_min(volt, i.datetime) AS volt, arg_min(rotate, i.datetime) AS rotate,
       arg_min(pressure, i.datetime) AS pressure, arg_min(vibration, i.datetime) AS vibration
FROM duplicate_key_mean i GROUP BY 1, 2
