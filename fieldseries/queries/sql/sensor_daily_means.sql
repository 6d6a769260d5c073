-- Every sensor's good readings as an unbroken daily series.
-- uses: dated_readings
WITH good AS (
    SELECT * FROM dated_readings WHERE flag = 'G'
), spanned AS (
    SELECT network, site, variable_name, sensor_id,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM good
    GROUP BY network, site, variable_name, sensor_id
)
SELECT network, site, variable_name, sensor_id, obs_date, count(obs_value) AS readings, avg(obs_value) AS mean_value
FROM spanned LEFT JOIN good USING (network, site, variable_name, sensor_id, obs_date)
GROUP BY ALL
