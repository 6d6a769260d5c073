-- Each band's mean within 50 m of every station.
-- uses: stations as places, place_cells, finite_pixels
WITH nearby AS (
    SELECT network, site, obs_date, pixel.* EXCLUDE (x, y, scl)
    FROM place_cells own JOIN finite_pixels pixel USING (image_id)
    WHERE (pow(pixel.x - own.x, 2) + pow(pixel.y - own.y, 2)) * cell_m * cell_m <= 2500
)
SELECT network, site, image_id, band, obs_date, count(*) AS cells, avg(band_value) AS mean_value
FROM (UNPIVOT nearby ON COLUMNS(* EXCLUDE (network, site, obs_date, image_id)) INTO NAME band VALUE band_value)
GROUP BY ALL
