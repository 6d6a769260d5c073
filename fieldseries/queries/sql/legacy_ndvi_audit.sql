-- The masked vegetation index beside the legacy one.
-- uses: stations as places, place_features
SELECT network, site, obs_date, ndvi, legacy_ndvi, legacy_ndvi - ndvi AS difference FROM place_features
