SELECT machineid, datetime,
       (comp IS NOT DISTINCT FROM 'comp1')::INT AS comp1,
       (comp IS NOT DISTINCT FROM 'comp2')::INT AS comp2,
       (comp IS NOT DISTINCT FROM 'comp3')::INT AS comp3,
       (comp IS NOT DISTINCT FROM 'comp4')::INT AS comp4
FROM telemetry FULL JOIN maint USING (machineid, datetime)
