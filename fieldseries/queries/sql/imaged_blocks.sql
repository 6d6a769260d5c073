-- Every 100 m block of a usable optical image, in the shape of the station list.
-- uses: flagged_pixels
SELECT grid_id, block_x, block_y, '' AS network, concat_ws('/', grid_id, block_x, block_y) AS site,
    origin_lon + (5 * block_x + 2.5) * step_lon AS longitude, origin_lat + (5 * block_y + 2.5) * step_lat AS latitude,
    min(obs_date) AS start_date, max(obs_date) AS end_date
FROM flagged_pixels JOIN pair_optical_scenes USING (image_id) JOIN grids USING (grid_id)
GROUP BY ALL
