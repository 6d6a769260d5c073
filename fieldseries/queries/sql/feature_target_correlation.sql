-- Each feature's correlation with soil moisture 0 to 14 days later.
-- uses: clean_panel
WITH lagged AS (
    SELECT site, obs_date, feature, seen, unnest(range(15))::INT AS lag_days
    FROM (UNPIVOT clean_panel ON ts, ta, p, vv, vh, ndvi, ndwi INTO NAME feature VALUE seen)
), paired AS (
    SELECT feature, lag_days, seen, soil_moisture
    FROM lagged JOIN clean_panel later ON later.site = lagged.site AND later.obs_date = lagged.obs_date + lag_days
    WHERE soil_moisture IS NOT NULL
), wanted AS (
    SELECT feature, unnest(range(15))::INT AS lag_days
    FROM (SELECT unnest(['ts', 'ta', 'p', 'vv', 'vh', 'ndvi', 'ndwi']) AS feature)
)
SELECT feature, lag_days, count(seen) AS pairs,
    if(min(seen) < max(seen) AND min(soil_moisture) < max(soil_moisture), corr(seen, soil_moisture), NULL)
        AS correlation
FROM wanted LEFT JOIN paired USING (feature, lag_days)
GROUP BY ALL
