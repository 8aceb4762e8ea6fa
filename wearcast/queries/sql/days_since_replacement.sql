-- uses: replacement_flags
SELECT DISTINCT machineid, datetime,
       epoch(datetime - max(datetime) FILTER (f.comp1 = 1) OVER w) / 86400 AS comp1,
       epoch(datetime - max(datetime) FILTER (f.comp2 = 1) OVER w) / 86400 AS comp2,
       epoch(datetime - max(datetime) FILTER (f.comp3 = 1) OVER w) / 86400 AS comp3,
       epoch(datetime - max(datetime) FILTER (f.comp4 = 1) OVER w) / 86400 AS comp4
FROM replacement_flags f
WINDOW w AS (PARTITION BY machineid ORDER BY datetime)
QUALIFY datetime > TIMESTAMP '2015-01-01'
