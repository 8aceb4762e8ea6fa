SELECT table_name, machineid, datetime,
       (errorid IS NOT DISTINCT FROM 'error1')::INT AS error1,
       (errorid IS NOT DISTINCT FROM 'error2')::INT AS error2,
       (errorid IS NOT DISTINCT FROM 'error3')::INT AS error3,
       (errorid IS NOT DISTINCT FROM 'error4')::INT AS error4,
       (errorid IS NOT DISTINCT FROM 'error5')::INT AS error5,
       (comp IS NOT DISTINCT FROM 'comp1')::INT AS comp1,
       (comp IS NOT DISTINCT FROM 'comp2')::INT AS comp2,
       (comp IS NOT DISTINCT FROM 'comp3')::INT AS comp3,
       (comp IS NOT DISTINCT FROM 'comp4')::INT AS comp4
FROM (
  SELECT 'machine_errors' AS table_name, * FROM machine_errors
  UNION ALL BY NAME SELECT 'maint' AS table_name, * FROM maint
)
