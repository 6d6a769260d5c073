-- Per soil layer, every station-day that a moisture sensor spans, snow days included.
-- uses: soil_sensor_days, daily_snow_cover
SELECT network, site, layer, obs_date,
    100 * avg(mean) FILTER (variable_name = 'soil_moisture') AS swc,
    avg(mean) FILTER (variable_name = 'soil_temperature') AS ts,
    coalesce(bool_or(snow_day), false) AS under_snow
FROM soil_sensor_days LEFT JOIN daily_snow_cover USING (network, site, obs_date)
GROUP BY network, site, layer, obs_date
HAVING bool_or(variable_name = 'soil_moisture')
