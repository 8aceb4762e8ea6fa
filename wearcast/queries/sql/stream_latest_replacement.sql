SELECT machineid, comp, max(datetime) AS replaced_at, count(DISTINCT datetime) AS replacements
FROM maint WHERE comp IN ('comp1', 'comp2', 'comp3', 'comp4') GROUP BY machineid, comp
