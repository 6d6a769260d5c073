-- The samples with nulls filled from up to two places away.
-- uses: clean_point_samples
WITH numbered AS (
    SELECT * EXCLUDE (obs_date), row_number() OVER (PARTITION BY site, product ORDER BY time_ms, scene_id) AS place
    FROM clean_point_samples
), neighbours AS (
    SELECT *,
        place - max(place) FILTER (seen IS NOT NULL) OVER earlier AS behind,
        min(place) FILTER (seen IS NOT NULL) OVER later - place AS ahead,
        arg_max(seen, place) OVER earlier AS previous,
        arg_min(seen, place) OVER later AS upcoming
    FROM numbered UNPIVOT INCLUDE NULLS (
        seen FOR band IN (b4, b8, b8a, b11, lst_day_1km, vv, vh, mean_2m_air_temperature, total_precipitation)
    )
    WINDOW earlier AS (PARTITION BY site, product, band ORDER BY place),
        later AS (PARTITION BY site, product, band ORDER BY place DESC)
), filled AS (
    SELECT site, product, scene_id, time_ms, band,
        CASE WHEN behind = 0 THEN seen WHEN behind <= 2 OR ahead <= 2
            THEN coalesce((previous * ahead + upcoming * behind) / (behind + ahead), previous, upcoming) END AS estimate
    FROM neighbours
)
SELECT * FROM filled PIVOT (
    max(estimate)
    FOR band IN ('b4', 'b8', 'b8a', 'b11', 'lst_day_1km', 'vv', 'vh', 'mean_2m_air_temperature', 'total_precipitation')
)
