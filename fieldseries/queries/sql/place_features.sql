-- All remote variables of each row of `places`, day by day.
-- uses: place_indices as indices, filled_indices
SELECT network, site, obs_date, ts, ta, p, dd, vv, vh, ndvi, ndwi, legacy_ndvi
FROM place_days JOIN filled_indices USING (network, site, obs_date)
