-- Each network's moisture by days since rain.
-- uses: network_days, weather_series
SELECT network, dd::INT AS dry_days, count(*) AS station_days, count(DISTINCT site) AS stations,
    avg(swc) AS mean_swc, min(swc) AS min_swc, max(swc) AS max_swc
FROM network_days JOIN weather_series USING (network, site, obs_date)
WHERE swc IS NOT NULL AND p IS NOT NULL
GROUP BY ALL
