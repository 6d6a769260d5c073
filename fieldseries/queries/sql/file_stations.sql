-- The stations of a sensor download, with the coordinates in their first file.
-- uses: sensor_file_readings
SELECT network, site, arg_min(longitude, file_path) AS longitude, arg_min(latitude, file_path) AS latitude,
    min(obs_time)::DATE AS start_date, max(obs_time)::DATE AS end_date
FROM sensor_file_readings
GROUP BY ALL
