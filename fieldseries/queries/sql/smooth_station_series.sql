-- Moisture and soil temperature with their 15-row means.
-- uses: combined_station_daily
SELECT source, origin, site, obs_date, swc, ts,
    if(count(swc) OVER nearby = 15, avg(swc) OVER nearby, NULL) AS swc_smooth,
    if(count(ts) OVER nearby = 15, avg(ts) OVER nearby, NULL) AS ts_smooth
FROM combined_station_daily
WINDOW nearby AS (PARTITION BY source, origin, site ORDER BY obs_date ROWS BETWEEN 11 PRECEDING AND 3 FOLLOWING)
