SELECT f.machineid, f.datetime, f.failure, any_value(model) AS model,
       max(m.datetime) AS replaced_at,
       epoch(f.datetime - max(m.datetime)) / 86400 AS days_in_service
FROM failures f
LEFT JOIN machines USING (machineid)
LEFT JOIN maint m ON m.machineid = f.machineid AND m.comp = f.failure AND m.datetime < f.datetime
WHERE f.failure IS NOT NULL GROUP BY 1, 2, 3
