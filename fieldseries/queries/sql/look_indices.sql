-- The unfilled daily indices from `looks`, one row per index.
-- uses: look_days
SELECT network, site, obs_date, unnest(['ndvi', 'ndwi']) AS index_name, unnest([seen_ndvi, seen_ndwi]) AS seen
FROM look_days
