-- How complete each variable of the network's feature table is at each station.
-- uses: network_features
WITH cells AS (
    SELECT network, site, obs_date, swc, unnest(['swc', 'ts', 'ta', 'p', 'vv', 'vh', 'ndvi', 'ndwi']) AS variable_name,
        unnest([swc, ts, ta, p, vv, vh, ndvi, ndwi]) AS seen
    FROM network_features
), runs AS (
    SELECT *, count(seen) OVER (PARTITION BY network, site, variable_name ORDER BY obs_date) AS run_no FROM cells
), gaps AS (
    SELECT *, count(*) FILTER (seen IS NULL) OVER (PARTITION BY network, site, variable_name, run_no) AS gap FROM runs
)
SELECT network, site, variable_name, count(*) AS total_days, count(seen) AS present_days,
    count(seen + swc) AS labelled_days, max(gap) AS longest_gap
FROM gaps
GROUP BY ALL
