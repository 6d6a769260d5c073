-- The bands at every station from every image of its period.
-- uses: stations as places, place_samples
SELECT network, site, image_id, product, time_ms, obs_date,
    b4, b8, b8a, b11, scl, probability, lst_day_1km, vv, vh, mean_2m_air_temperature, total_precipitation
FROM place_samples
