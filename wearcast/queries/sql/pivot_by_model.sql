-- uses: duplicate_key_mean
SELECT datetime,
       avg(volt) FILTER (model = 'model1') AS model1, avg(volt) FILTER (model = 'model2') AS model2,
       avg(volt) FILTER (model = 'model3') AS model3, avg(volt) FILTER (model = 'model4') AS model4
FROM duplicate_key_mean LEFT JOIN machines USING (machineid) GROUP BY datetime
