-- How far each topsoil moisture sensor strays from the others at its station.
-- uses: soil_sensor_days
WITH means AS (
    SELECT * FROM soil_sensor_days WHERE layer = 'surface' AND variable_name = 'soil_moisture' AND mean IS NOT NULL
), differences AS (
    SELECT network, site, own.sensor_id, obs_date, 100 * avg(own.mean - other.mean) AS difference
    FROM means own JOIN means other USING (network, site, obs_date)
    WHERE own.sensor_id != other.sensor_id
    GROUP BY ALL
)
SELECT network, site, sensor_id, count(*) AS shared_days, avg(difference) AS bias,
    avg(abs(difference)) AS mean_abs_diff, max(abs(difference)) AS max_abs_diff
FROM differences
GROUP BY ALL
