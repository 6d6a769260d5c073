-- Per soil layer, each sensor's mean of good readings on every day from its first to its last.
-- uses: dated_readings
WITH layers(layer, shallowest, deepest) AS (
    VALUES ('surface', 0::DOUBLE, 0.05::DOUBLE), ('root', 0.05, 0.3), ('deep', 0.3, 1)
), means AS (
    SELECT network, site, layer, variable_name, sensor_id, obs_date, avg(obs_value) AS mean
    FROM dated_readings JOIN layers ON depth_from >= shallowest AND depth_to <= deepest
    WHERE flag = 'G' AND variable_name IN ('soil_moisture', 'soil_temperature')
    GROUP BY ALL
), spanned AS (
    SELECT network, site, layer, variable_name, sensor_id,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM means
    GROUP BY network, site, layer, variable_name, sensor_id
)
SELECT * FROM spanned LEFT JOIN means USING (network, site, layer, variable_name, sensor_id, obs_date)
