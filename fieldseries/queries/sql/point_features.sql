-- Every point's daily series of all remote variables.
-- uses: point_indices as indices, filled_indices
SELECT site, obs_date, ts, ta, p,
    coalesce(obs_date - max(obs_date) FILTER (p > 0) OVER earlier, count(*) OVER earlier)::DOUBLE AS dd,
    vv, vh, ndvi, ndwi
FROM point_days JOIN filled_indices USING (site, obs_date)
WINDOW earlier AS (PARTITION BY site ORDER BY obs_date)
