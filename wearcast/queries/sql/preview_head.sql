-- uses: _readings
(SELECT 'telemetry' AS table_name, datetime, machineid, volt, rotate, pressure, vibration
 FROM _readings ORDER BY ALL NULLS FIRST LIMIT 5)
UNION ALL BY NAME
(SELECT 'machine_errors' AS table_name, datetime, machineid, errorid
 FROM machine_errors ORDER BY ALL NULLS FIRST LIMIT 5)
UNION ALL BY NAME
(SELECT 'maint' AS table_name, datetime, machineid, comp
 FROM maint ORDER BY ALL NULLS FIRST LIMIT 5)
UNION ALL BY NAME
(SELECT 'failures' AS table_name, datetime, machineid, failure
 FROM failures ORDER BY ALL NULLS FIRST LIMIT 5)
UNION ALL BY NAME
(SELECT 'machines' AS table_name, machineid, model, age
 FROM machines ORDER BY ALL NULLS FIRST LIMIT 5)
