-- Each point's first sample per product and day.
-- uses: clean_point_samples
SELECT site, product, obs_date, * EXCLUDE (site, product, obs_date)
FROM clean_point_samples
QUALIFY row_number() OVER (PARTITION BY site, product, obs_date ORDER BY time_ms, scene_id) = 1
