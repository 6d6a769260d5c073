-- Every day of each row of `places` with the unfilled variables of each product's first row of `looks`.
WITH firsts AS (
    SELECT looks.* FROM looks JOIN places USING (network, site)
    WHERE end_date > CASE product WHEN 'radar' THEN DATE '2014-10-03' WHEN 'reflectance' THEN DATE '2017-03-28'
        ELSE DATE '-infinity' END
    QUALIFY row_number() OVER (PARTITION BY network, site, product, obs_date ORDER BY taken) = 1
), spanned AS (
    SELECT network, site, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS obs_date FROM places
)
SELECT network, site, obs_date,
    max(mean_2m_air_temperature - 273.15) FILTER (product = 'reanalysis') AS ta,
    max(total_precipitation * 1000) FILTER (product = 'reanalysis') AS p,
    max(vv) FILTER (product = 'radar') AS vv,
    max(vh) FILTER (product = 'radar') AS vh,
    max((b8 - b4) / nullif(b8 + b4, 0)) FILTER (product = 'reflectance') AS seen_ndvi,
    max((b8a - b11) / nullif(b8a + b11, 0)) FILTER (product = 'reflectance') AS seen_ndwi
FROM spanned LEFT JOIN firsts USING (network, site, obs_date)
GROUP BY ALL
