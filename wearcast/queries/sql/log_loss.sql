SELECT model_version, count(*) AS scored_rows,
       avg(-ln(least(greatest(of_class, 1e-15), 1))) AS multiclass_loss,
       avg(-ln(least(greatest(of_outcome, 1e-15), 1))) AS binary_loss
FROM (
  SELECT model_version,
         CASE actual WHEN 'comp1' THEN p_comp1 WHEN 'comp2' THEN p_comp2 WHEN 'comp3' THEN p_comp3
                     WHEN 'comp4' THEN p_comp4 WHEN 'none' THEN p_none END AS of_class,
         CASE actual WHEN 'none' THEN p_none ELSE 1 - p_none END AS of_outcome
  FROM score_log WHERE NOT isnan(p_comp1 + p_comp2 + p_comp3 + p_comp4 + p_none)
)
WHERE of_class IS NOT NULL GROUP BY model_version
