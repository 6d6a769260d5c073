-- Every day spanned by one of a tower's files, frozen ones included.
-- uses: tower_readings
WITH spans AS (
    SELECT site_id, min(obs_time)::DATE AS first_day, max(obs_time)::DATE AS last_day
    FROM tower_readings
    GROUP BY site_id, file_path
), spanned AS (
    SELECT DISTINCT site_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS obs_date FROM spans
), probes AS (
    SELECT site_id, obs_time::DATE AS obs_date, column_name, avg(obs_value) AS mean, sum(obs_value) AS total
    FROM tower_readings
    GROUP BY ALL
)
SELECT obs_date, site_id, site,
    avg(mean) FILTER (column_name LIKE 'SWC%') AS swc,
    avg(mean) FILTER (column_name LIKE 'TS%') AS ts,
    avg(mean) FILTER (column_name LIKE 'TA%') AS ta,
    coalesce(sum(total) FILTER (column_name = 'P'), 0) AS p
FROM spanned JOIN tower_sites USING (site_id) LEFT JOIN probes USING (site_id, obs_date)
GROUP BY ALL
