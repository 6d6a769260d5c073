-- The usable optical images' pixels with their block and their cloud and darkness tests.
-- uses: pair_optical_scenes, finite_pixels
SELECT own.image_id, own.x, own.y, floor(own.x / 5)::INT AS block_x, floor(own.y / 5)::INT AS block_y, solar_azimuth,
    coalesce(clouds.probability > 50, false) AS cloud, coalesce(own.b8 < 1500 AND own.scl != 6, false) AS dark
FROM pair_optical_scenes JOIN finite_pixels own USING (image_id)
    LEFT JOIN finite_pixels clouds ON clouds.image_id = probability_image_id AND clouds.x = own.x AND clouds.y = own.y
