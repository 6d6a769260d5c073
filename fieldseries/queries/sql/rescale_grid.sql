-- Every optical image at 100 m.
-- uses: finite_pixels
SELECT image_id, floor(x / 5)::INT AS block_x, floor(y / 5)::INT AS block_y, count(*) AS cells,
    avg(b4) AS b4, avg(b8) AS b8, avg(b8a) AS b8a, avg(b11) AS b11, coalesce(bool_or(scl = 6), false) AS water
FROM finite_pixels JOIN scenes USING (image_id)
WHERE product = 'reflectance'
GROUP BY ALL
