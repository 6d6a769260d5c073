-- How much of each optical image the mask removes.
-- uses: cloud_mask
SELECT image_id, obs_date, cloudy_pct, count(x) AS cells, count(*) FILTER (cloud) AS cloud_cells,
    count(*) FILTER (shadow) AS shadow_cells, count(*) FILTER (cloudmask) AS masked_cells,
    count(*) FILTER ((cloud OR shadow) AND NOT cloudmask) AS speck_cells,
    100 * masked_cells / nullif(cells, 0) AS masked_pct
FROM pair_optical_scenes LEFT JOIN cloud_mask USING (image_id)
GROUP BY image_id, obs_date, cloudy_pct
