-- The clear optical images with their first cloud-probability image.
-- uses: dated_scenes
SELECT optical.image_id, scene_id, optical.grid_id, optical.obs_date, optical.cloudy_pct, optical.solar_azimuth,
    min(clouds.image_id) AS probability_image_id, count(*) AS partners
FROM dated_scenes optical JOIN scenes clouds USING (scene_id)
WHERE optical.product = 'reflectance' AND optical.cloudy_pct <= 80 AND clouds.product = 'cloud_probability'
GROUP BY ALL
