-- uses: _sensor_values
SELECT machineid, datetime, sensor, reading FROM _sensor_values
