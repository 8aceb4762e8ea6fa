-- One row per reading and sensor.
-- uses: _readings
SELECT *,
       CASE WHEN datetime < TIMESTAMP '2015-09-30 01:00:00' THEN 'train' ELSE 'eval' END AS split
FROM _readings UNPIVOT INCLUDE NULLS (reading FOR sensor IN (volt, rotate, pressure, vibration))
