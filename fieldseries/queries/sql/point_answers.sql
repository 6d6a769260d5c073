-- Every station's usable samples at 50 m, without masked pixels, and with only their own product's bands.
-- uses: stations as places, scaled_looks
SELECT network, site, taken[2] AS image_id, scenes.product, scene_id, time_ms, longitude, latitude,
    if(scenes.product = 'reflectance', COLUMNS('^b\d+a?$'), NULL) AS "\0",
    if(scenes.product = 'surface_temperature', lst_day_1km, NULL) AS lst_day_1km,
    if(scenes.product = 'radar', COLUMNS('^v[vh]$'), NULL) AS "\0",
    if(scenes.product = 'reanalysis', COLUMNS('^(mean_2m_air_temperature|total_precipitation)$'), NULL) AS "\0"
FROM scaled_looks JOIN stations USING (network, site) JOIN scenes ON scenes.image_id = taken[2]
WHERE CASE scenes.product
    WHEN 'radar' THEN end_date > DATE '2014-10-03'
    WHEN 'reflectance' THEN end_date > DATE '2017-03-28'
    ELSE scenes.product IN ('surface_temperature', 'reanalysis') END
