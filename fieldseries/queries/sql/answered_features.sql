-- The feature table of a sensor download, with remote variables from point answers.
-- uses: file_sensors as sensor_readings, file_stations as stations, network_site_catalog as places
-- uses: answered_looks as looks, look_features
SELECT * FROM look_features
