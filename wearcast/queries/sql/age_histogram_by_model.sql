SELECT model, (2 * floor(age / 2))::BIGINT AS age_from, (2 * floor(age / 2) + 2)::BIGINT AS age_to,
       count(*) AS machine_count
FROM machines WHERE model IN ('model1', 'model2', 'model3', 'model4') AND age IS NOT NULL
GROUP BY ALL
