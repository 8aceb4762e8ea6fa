-- uses: telemetry_features
SELECT * FROM telemetry_features
