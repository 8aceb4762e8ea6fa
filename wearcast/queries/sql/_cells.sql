-- Every value of the five inputs, as text and, where it is one, as a number.
-- uses: _sensor_values, _events
SELECT 'telemetry' AS feed, sensor AS column_name, machineid,
       reading::VARCHAR AS content, reading AS number
FROM _sensor_values
UNION ALL SELECT 'telemetry', 'datetime', machineid, datetime::VARCHAR, NULL FROM telemetry
UNION ALL SELECT 'telemetry', 'machineid', machineid, machineid::VARCHAR, machineid FROM telemetry
UNION ALL SELECT table_name, 'datetime', machineid, datetime::VARCHAR, NULL FROM _events
UNION ALL SELECT table_name, 'machineid', machineid, machineid::VARCHAR, machineid FROM _events
UNION ALL SELECT 'machine_errors', 'errorid', machineid, errorid, NULL FROM machine_errors
UNION ALL SELECT 'maint', 'comp', machineid, comp, NULL FROM maint
UNION ALL SELECT 'failures', 'failure', machineid, failure, NULL FROM failures
UNION ALL SELECT 'machines', 'machineid', machineid, machineid::VARCHAR, machineid FROM machines
UNION ALL SELECT 'machines', 'model', machineid, model, NULL FROM machines
UNION ALL SELECT 'machines', 'age', machineid, age::VARCHAR, age FROM machines
