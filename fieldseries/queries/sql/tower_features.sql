-- The towers' feature table, with dry days from their own rain.
-- uses: tower_places as places, place_features
SELECT obs_date, site_id, site, swc, own.ts, own.ta, own.p, vv, vh, ndvi, ndwi,
    coalesce(obs_date - max(obs_date) FILTER (own.p > 0) OVER earlier, count(*) OVER earlier)::DOUBLE AS dd
FROM (SELECT network AS site_id, * FROM place_features) LEFT JOIN tower_days own USING (site_id, site, obs_date)
WINDOW earlier AS (PARTITION BY site_id ORDER BY obs_date)
