-- Each tower's gap-filled moisture and days since rain.
-- uses: all_tower_days
WITH record AS (
    SELECT site_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM all_tower_days
    GROUP BY site_id
), neighbours AS (
    SELECT site_id, obs_date, swc AS measured, p,
        obs_date - max(obs_date) FILTER (swc IS NOT NULL) OVER earlier AS behind,
        min(obs_date) FILTER (swc IS NOT NULL) OVER later - obs_date AS ahead,
        arg_max(swc, obs_date) OVER earlier AS previous,
        arg_min(swc, obs_date) OVER later AS upcoming,
        coalesce(obs_date - max(obs_date) FILTER (p > 0) OVER earlier, count(*) OVER earlier)::DOUBLE AS dd
    FROM record LEFT JOIN all_tower_days USING (site_id, obs_date)
    WINDOW earlier AS (PARTITION BY site_id ORDER BY obs_date), later AS (PARTITION BY site_id ORDER BY obs_date DESC)
)
SELECT site_id, obs_date,
    CASE WHEN behind = 0 THEN measured WHEN behind <= 30 OR ahead <= 30
        THEN coalesce((previous * ahead + upcoming * behind) / (behind + ahead), previous, upcoming) END AS swc,
    measured IS NULL AND swc IS NOT NULL AS filled, p, dd
FROM neighbours
