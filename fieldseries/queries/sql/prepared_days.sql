-- Every accepted site's standardised days on the model's calendar.
-- uses: scaler_statistics
WITH scaled AS (
    SELECT site, obs_date, feature, (seen - mean_value) / nullif(std_value, 0) AS score
    FROM (UNPIVOT clean_panel ON ts, ta, p, vv, vh, ndvi, ndwi INTO NAME feature VALUE seen)
        JOIN scaler_statistics USING (feature)
    WHERE soil_moisture IS NOT NULL
), wide AS (
    SELECT * FROM scaled PIVOT (max(score) FOR feature IN ('ts', 'ta', 'p', 'vv', 'vh', 'ndvi', 'ndwi'))
), spanned AS (
    SELECT site, split, unnest(generate_series(DATE '2017-03-28', DATE '2020-07-09', INTERVAL 1 DAY))::DATE AS obs_date
    FROM split_sites
    WHERE split != 'rejected'
)
SELECT site, split, obs_date, (obs_date - DATE '2017-03-27')::INT AS step_no,
    coalesce(COLUMNS(['ts', 'ta', 'p', 'vv', 'vh', 'ndvi', 'ndwi']), 0) AS "\0",
    coalesce(soil_moisture, 0) AS target, soil_moisture IS NOT NULL AS observed
FROM spanned LEFT JOIN wide USING (site, obs_date)
    LEFT JOIN (SELECT site, obs_date, soil_moisture FROM clean_panel) USING (site, obs_date)
