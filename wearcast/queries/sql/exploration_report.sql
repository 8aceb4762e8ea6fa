SELECT 'telemetry' AS table_name, count(*) AS row_count, count(DISTINCT machineid) AS machine_count,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM telemetry
UNION ALL
SELECT 'machine_errors', count(*), count(DISTINCT machineid), min(datetime), max(datetime)
FROM machine_errors
UNION ALL
SELECT 'maint', count(*), count(DISTINCT machineid), min(datetime), max(datetime) FROM maint
UNION ALL
SELECT 'failures', count(*), count(DISTINCT machineid), min(datetime), max(datetime) FROM failures
UNION ALL
SELECT 'machines', count(*), count(DISTINCT machineid), NULL, NULL FROM machines
