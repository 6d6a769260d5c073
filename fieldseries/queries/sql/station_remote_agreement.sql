-- How well remote temperature and rain match each tower's own.
-- uses: tower_features_with_remote_weather
WITH pairs AS (
    SELECT site_id, unnest(['ts', 'ta', 'p']) AS variable_name,
        unnest([own.ts, own.ta, own.p]) AS measured, unnest([remote.ts, remote.ta, remote.p]) AS sensed
    FROM tower_days own JOIN tower_features_with_remote_weather remote USING (site_id, obs_date)
)
SELECT site_id, variable_name, count(*) AS paired_days, avg(sensed - measured) AS bias,
    avg(abs(sensed - measured)) AS mae, sqrt(avg(pow(sensed - measured, 2))) AS rmse,
    if(count(DISTINCT sensed) > 1 AND count(DISTINCT measured) > 1, corr(sensed, measured), NULL) AS correlation
FROM pairs
WHERE sensed - measured IS NOT NULL
GROUP BY ALL
