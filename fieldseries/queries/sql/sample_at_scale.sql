-- The bands at every station, averaged by area over its cell of at least 50 m.
-- uses: stations as places, scaled_pixels
SELECT network, site, image_id, product, time_ms, obs_date,
    weighted_avg(b4, area) AS b4, weighted_avg(b8, area) AS b8,
    weighted_avg(b8a, area) AS b8a, weighted_avg(b11, area) AS b11,
    if(count(DISTINCT scl) = 1, min(scl), NULL) AS scl,
    weighted_avg(probability, area) AS probability, weighted_avg(lst_day_1km, area) AS lst_day_1km,
    weighted_avg(vv, area) AS vv, weighted_avg(vh, area) AS vh,
    weighted_avg(mean_2m_air_temperature, area) AS mean_2m_air_temperature,
    weighted_avg(total_precipitation, area) AS total_precipitation
FROM scaled_pixels
GROUP BY network, site, image_id, product, time_ms, obs_date
