-- The sensor readings with their day, and with numbers that are not finite as null.
SELECT * REPLACE (
        if(isfinite(obs_value), obs_value, NULL) AS obs_value,
        if(isfinite(depth_from), depth_from, NULL) AS depth_from,
        if(isfinite(depth_to), depth_to, NULL) AS depth_to
    ),
    obs_time::DATE AS obs_date
FROM sensor_readings
