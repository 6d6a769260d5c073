-- Every day of each row of `places` with the values of each product's first usable sample.
-- uses: place_samples
WITH firsts AS (
    SELECT * FROM place_samples WHERE usable
    QUALIFY row_number() OVER (PARTITION BY network, site, product, obs_date ORDER BY time_ms, image_id) = 1
), spanned AS (
    SELECT network, site, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS obs_date FROM places
), merged AS (
    SELECT network, site, obs_date,
        max(image_id) FILTER (product = 'surface_temperature') AS thermal_image_id,
        max(lst_day_1km * 0.02 - 273.15) FILTER (product = 'surface_temperature') AS ts,
        max(mean_2m_air_temperature - 273.15) FILTER (product = 'reanalysis') AS ta,
        max(total_precipitation * 1000) FILTER (product = 'reanalysis') AS p,
        max(image_id) FILTER (product = 'radar') AS radar_image_id,
        max(vv) FILTER (product = 'radar') AS vv,
        max(vh) FILTER (product = 'radar') AS vh,
        max(image_id) FILTER (product = 'reflectance') AS image_id
    FROM spanned LEFT JOIN firsts USING (network, site, obs_date)
    GROUP BY ALL
)
SELECT *, coalesce(obs_date - max(obs_date) FILTER (p > 0) OVER earlier, count(*) OVER earlier)::DOUBLE AS dd
FROM merged
WINDOW earlier AS (PARTITION BY network, site ORDER BY obs_date)
