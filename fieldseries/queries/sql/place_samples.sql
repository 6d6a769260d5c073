-- The bands at each row of `places`, and whether the sample may be used for daily series.
-- uses: place_cells, finite_pixels, pair_optical_scenes
SELECT place_cells.*, finite_pixels.* EXCLUDE (image_id, x, y),
    CASE place_cells.product
        WHEN 'radar' THEN end_date > DATE '2014-10-03' AND instrument_mode = 'IW'
            AND list_has_all(polarisations, ['VV', 'VH'])
        WHEN 'reflectance' THEN end_date > DATE '2017-03-28' AND image_id IN (SELECT image_id FROM pair_optical_scenes)
        ELSE true END AS usable
FROM place_cells JOIN finite_pixels USING (image_id, x, y) JOIN scenes USING (image_id)
