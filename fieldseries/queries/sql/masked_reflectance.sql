-- The usable optical images' own bands with the mask beside them.
-- uses: cloud_mask
SELECT DISTINCT image_id, x, y, b4, b8, b8a, b11, scl, cloud, dark, shadow, cloudmask
FROM cloud_mask JOIN pixels USING (image_id, x, y)
