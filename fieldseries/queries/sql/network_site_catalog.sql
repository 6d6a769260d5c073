-- Each listed station's coordinates and first and last day.
-- uses: network_days
SELECT network, site, latitude, longitude, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS day_rows
FROM stations JOIN network_days USING (network, site)
GROUP BY ALL
