-- Which products apply to each station, and their images there.
-- uses: stations as places, place_samples
WITH offered AS (
    SELECT network, site, unnest(['surface_temperature', 'reanalysis', 'radar', 'reflectance']) AS product,
        coalesce(start_date <= end_date, false)
            AND unnest([true, true, end_date > DATE '2014-10-03', end_date > DATE '2017-03-28']) AS available
    FROM stations
)
SELECT network, site, product, available, count(image_id) AS images, count(*) FILTER (usable) AS usable_images,
    count(DISTINCT obs_date) FILTER (usable) AS usable_days
FROM offered LEFT JOIN place_samples USING (network, site, product)
GROUP BY ALL
