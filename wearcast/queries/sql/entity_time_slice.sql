-- uses: _readings
SELECT datetime, volt FROM _readings
WHERE machineid = 1 AND datetime > TIMESTAMP '2015-01-01' AND datetime < TIMESTAMP '2015-02-01'
