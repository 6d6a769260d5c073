-- The rows of `indices` filled up to 30 days from a known value, one column per index.
WITH neighbours AS (
    SELECT *,
        obs_date - max(obs_date) FILTER (seen IS NOT NULL) OVER earlier AS behind,
        min(obs_date) FILTER (seen IS NOT NULL) OVER later - obs_date AS ahead,
        arg_max(seen, obs_date) OVER earlier AS previous,
        arg_min(seen, obs_date) OVER later AS upcoming
    FROM indices
    WINDOW earlier AS (PARTITION BY network, site, index_name ORDER BY obs_date),
        later AS (PARTITION BY network, site, index_name ORDER BY obs_date DESC)
), filled AS (
    SELECT *, CASE WHEN behind = 0 THEN seen WHEN behind <= 30 OR ahead <= 30
        THEN coalesce((previous * ahead + upcoming * behind) / (behind + ahead), previous, upcoming) END AS estimate
    FROM neighbours
)
SELECT network, site, obs_date,
    max(estimate) FILTER (index_name = 'ndvi') AS ndvi,
    max(estimate) FILTER (index_name = 'ndwi') AS ndwi,
    max(estimate) FILTER (index_name = 'legacy_ndvi') AS legacy_ndvi
FROM filled
GROUP BY ALL
