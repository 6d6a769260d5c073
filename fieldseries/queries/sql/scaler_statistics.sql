-- Each feature's mean and standard deviation on the training sites.
-- uses: split_sites
WITH training AS (
    SELECT * FROM clean_panel JOIN split_sites USING (site)
    WHERE split = 'train' AND soil_moisture IS NOT NULL AND obs_date BETWEEN DATE '2017-03-28' AND DATE '2020-07-09'
)
SELECT feature, count(seen) AS value_count, avg(seen) AS mean_value, stddev_samp(seen) AS std_value
FROM (SELECT unnest(['ts', 'ta', 'p', 'vv', 'vh', 'ndvi', 'ndwi']) AS feature)
    LEFT JOIN (UNPIVOT training ON ts, ta, p, vv, vh, ndvi, ndwi INTO NAME feature VALUE seen) USING (feature)
GROUP BY feature
