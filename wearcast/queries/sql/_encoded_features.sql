-- The labelled table with the machine model one-hot.
-- uses: labeled_features
SELECT * EXCLUDE (model, failure),
       (model IS NOT DISTINCT FROM 'model1')::INT AS model_model1,
       (model IS NOT DISTINCT FROM 'model2')::INT AS model_model2,
       (model IS NOT DISTINCT FROM 'model3')::INT AS model_model3,
       (model IS NOT DISTINCT FROM 'model4')::INT AS model_model4,
       failure
FROM labeled_features
