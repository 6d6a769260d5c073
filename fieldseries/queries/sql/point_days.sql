-- Each point's unfilled daily variables.
-- uses: point_samples_daily
SELECT site, obs_date,
    max(lst_day_1km * 0.02 - 273.15) FILTER (product = 'surface_temperature') AS ts,
    max(mean_2m_air_temperature - 273.15) FILTER (product = 'reanalysis') AS ta,
    max(total_precipitation * 1000) FILTER (product = 'reanalysis') AS p,
    max(vv) FILTER (product = 'radar') AS vv,
    max(vh) FILTER (product = 'radar') AS vh,
    max((b8 - b4) / nullif(b8 + b4, 0)) FILTER (product = 'reflectance') AS seen_ndvi,
    max((b8a - b11) / nullif(b8a + b11, 0)) FILTER (product = 'reflectance') AS seen_ndwi
FROM point_samples_daily
GROUP BY ALL
