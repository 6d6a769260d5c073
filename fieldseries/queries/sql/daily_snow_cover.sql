-- Whether snow lay on the ground, per station and day.
-- uses: dated_readings
SELECT network, site, obs_date, count(*) AS readings, count(*) FILTER (obs_value > 0) AS snow_readings,
    max(obs_value) AS max_depth, snow_readings > 0 AS snow_day
FROM dated_readings
WHERE variable_name = 'snow_depth' AND depth_from = 0 AND depth_to = 0
GROUP BY network, site, obs_date
