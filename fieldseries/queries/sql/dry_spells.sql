-- Every run of days without rain at each point.
-- uses: point_features
WITH runs AS (
    SELECT *, count(*) FILTER (p > 0) OVER (PARTITION BY site ORDER BY obs_date) AS run_no,
        max(obs_date) OVER (PARTITION BY site) AS final_date
    FROM point_features
)
SELECT site, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS spell_days,
    (count(*) - count(p))::INT AS unknown_days, max(obs_date) = max(final_date) AS ongoing,
    first(ndvi ORDER BY obs_date) AS ndvi_start, last(ndvi ORDER BY obs_date) AS ndvi_end
FROM runs
WHERE p <= 0 OR p IS NULL
GROUP BY site, run_no
