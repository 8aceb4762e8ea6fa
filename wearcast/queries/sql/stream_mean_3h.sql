-- uses: telemetry_mean_3h
SELECT * FROM telemetry_mean_3h
