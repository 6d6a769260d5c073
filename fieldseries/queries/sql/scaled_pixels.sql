-- The pixels that overlap the cell of at least 50 m of each row of `places`, with the area that they have in it.
-- uses: dated_scenes, finite_pixels
WITH placed AS (
    SELECT network, site, end_date, image_id, product, time_ms, obs_date, greatest(50 / cell_m, 1) AS factor,
        floor((longitude - origin_lon) / (step_lon * factor)) AS coarse_x,
        floor((latitude - origin_lat) / (step_lat * factor)) AS coarse_y
    FROM dated_scenes JOIN grids USING (grid_id) JOIN places ON obs_date BETWEEN start_date AND end_date
)
SELECT *,
    greatest(least(x + 1, (coarse_x + 1) * factor) - greatest(x, coarse_x * factor), 0)
        * greatest(least(y + 1, (coarse_y + 1) * factor) - greatest(y, coarse_y * factor), 0) AS area
FROM placed JOIN finite_pixels USING (image_id)
WHERE isfinite(coarse_x + coarse_y) AND area > 0
