-- The first samples on each point's unbroken calendar.
-- uses: first_point_samples
WITH spanned AS (
    SELECT site, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM clean_point_samples
    GROUP BY site
)
SELECT * EXCLUDE (time_ms)
FROM (SELECT DISTINCT site, product FROM point_samples) JOIN spanned USING (site)
    LEFT JOIN first_point_samples USING (site, product, obs_date)
