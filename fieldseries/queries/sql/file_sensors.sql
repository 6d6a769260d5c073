-- The readings of a sensor download, each file being one sensor.
-- uses: sensor_file_readings
SELECT *, file_path AS sensor_id FROM sensor_file_readings
