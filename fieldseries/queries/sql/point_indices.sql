-- Each point's unfilled daily indices, one row per index.
-- uses: point_days
SELECT '' AS network, site, obs_date, unnest(['ndvi', 'ndwi']) AS index_name, unnest([seen_ndvi, seen_ndwi]) AS seen
FROM point_days
