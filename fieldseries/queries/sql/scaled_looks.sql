-- The usable samples at 50 m of each row of `places`, without masked pixels.
-- uses: scaled_pixels, cloud_mask
WITH weighted AS (
    SELECT scaled_pixels.*, if(cloudmask, NULL, area) AS weight
    FROM scaled_pixels JOIN scenes USING (image_id) LEFT JOIN cloud_mask USING (image_id, x, y)
    WHERE CASE scenes.product
        WHEN 'radar' THEN instrument_mode = 'IW' AND list_has_all(polarisations, ['VV', 'VH'])
        WHEN 'reflectance' THEN cloudmask IS NOT NULL
        ELSE true END
)
SELECT network, site, product, obs_date, (time_ms, image_id) AS taken,
    sum(COLUMNS('^(b\d+a?|lst_day_1km|v[vh]|mean_2m_air_temperature|total_precipitation)$') * weight)
        / sum(COLUMNS('^(b\d+a?|lst_day_1km|v[vh]|mean_2m_air_temperature|total_precipitation)$') * 0 + weight) AS "\0"
FROM weighted
GROUP BY network, site, product, obs_date, time_ms, image_id
