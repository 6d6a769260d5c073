-- Each tower's coordinates and first and last day.
-- uses: tower_days
SELECT site_id, site, latitude, longitude, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS day_rows
FROM tower_days JOIN tower_sites USING (site_id, site)
GROUP BY ALL
