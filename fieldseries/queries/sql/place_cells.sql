-- The cell of each row of `places` in every image of its period.
-- uses: dated_scenes
SELECT network, site, start_date, end_date, image_id, product, time_ms, obs_date, cell_m,
    floor((longitude - origin_lon) / step_lon) AS x, floor((latitude - origin_lat) / step_lat) AS y
FROM dated_scenes JOIN grids USING (grid_id) JOIN places ON obs_date BETWEEN start_date AND end_date
