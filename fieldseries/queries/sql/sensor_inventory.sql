-- Every sensor with its depth and extent.
-- uses: dated_readings
SELECT network, site, variable_name, sensor_id, min(depth_from) AS depth_from, max(depth_to) AS depth_to,
    count(*) AS readings, count(obs_value) FILTER (flag = 'G') AS good_readings,
    count(DISTINCT obs_time) AS distinct_times, min(obs_time) AS first_time, max(obs_time) AS last_time,
    bool_or(stations.site IS NOT NULL) AS listed
FROM dated_readings LEFT JOIN stations USING (network, site)
GROUP BY network, site, variable_name, sensor_id
