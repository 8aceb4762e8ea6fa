-- Errors, replacements and failures in one table.
SELECT 'machine_errors' AS table_name, machineid, datetime, delivered, errorid AS category
FROM machine_errors
UNION ALL SELECT 'maint', machineid, datetime, delivered, comp FROM maint
UNION ALL SELECT 'failures', machineid, datetime, delivered, failure FROM failures
