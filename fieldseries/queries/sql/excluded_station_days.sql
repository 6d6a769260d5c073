-- The frozen and snow-covered days that harmonising removes.
-- uses: all_tower_days, all_network_days
SELECT 'tower' AS source, site_id AS origin, site, obs_date, 'frozen' AS reason, swc, ts
FROM all_tower_days WHERE ts < 0
UNION ALL
SELECT 'network', network, site, obs_date, 'snow', swc, ts
FROM all_network_days WHERE layer = 'surface' AND under_snow
