-- Each sensor's runs of days without a usable reading.
-- uses: dated_readings
WITH usable AS (
    SELECT DISTINCT network, site, variable_name, sensor_id, obs_date
    FROM dated_readings WHERE flag = 'G' AND obs_value IS NOT NULL
), gaps AS (
    SELECT network, site, variable_name, sensor_id, obs_date + 1 AS start_date,
        lead(obs_date) OVER (PARTITION BY network, site, variable_name, sensor_id ORDER BY obs_date) - 1 AS end_date
    FROM usable
    QUALIFY start_date <= end_date
)
SELECT network, site, variable_name, sensor_id, start_date, end_date, (end_date - start_date + 1)::INT AS gap_days,
    count(*) FILTER (obs_date BETWEEN start_date AND end_date) AS rejected_readings
FROM gaps JOIN dated_readings USING (network, site, variable_name, sensor_id)
GROUP BY ALL
