-- The network's daily table with uncombined sensors and the inverted snow test.
-- uses: soil_sensor_days
WITH moisture AS (
    SELECT network, site, obs_date, sensor_id AS moisture_sensor_id, 100 * mean AS swc
    FROM soil_sensor_days WHERE layer = 'surface' AND variable_name = 'soil_moisture'
), temperature AS (
    SELECT network, site, obs_date, sensor_id AS temperature_sensor_id, mean AS ts
    FROM soil_sensor_days WHERE layer = 'surface' AND variable_name = 'soil_temperature'
), snow AS (
    SELECT * FROM dated_readings WHERE variable_name = 'snow_depth' AND depth_from = 0 AND depth_to = 0
), never_bare AS (
    SELECT network, site, sensor_id AS snow_sensor_id,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM snow
    GROUP BY network, site, sensor_id
    EXCEPT
    SELECT network, site, sensor_id, obs_date FROM snow WHERE obs_value <= 0
)
SELECT network, site, obs_date, moisture_sensor_id, temperature_sensor_id, snow_sensor_id, swc, ts
FROM moisture LEFT JOIN temperature USING (network, site, obs_date) LEFT JOIN never_bare USING (network, site, obs_date)
WHERE snow_sensor_id IS NOT NULL OR network NOT IN (SELECT network FROM snow)
