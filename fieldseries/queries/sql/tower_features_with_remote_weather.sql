-- The towers' moisture with remote temperature and rain.
-- uses: tower_places as places, place_days
SELECT obs_date, site_id, site, swc, remote.ts, remote.ta, remote.p, dd
FROM (SELECT network AS site_id, * FROM place_days) remote LEFT JOIN tower_days USING (site_id, site, obs_date)
