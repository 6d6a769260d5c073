-- The indices of every unmasked pixel.
-- uses: cloud_mask
SELECT image_id, x, y, (b8 - b4) / nullif(b8 + b4, 0) AS ndvi, (b8a - b11) / nullif(b8a + b11, 0) AS ndwi
FROM cloud_mask JOIN finite_pixels USING (image_id, x, y)
WHERE NOT cloudmask
