-- Tower and network days in one table.
-- uses: tower_days, network_days
SELECT 'tower' AS source, site_id AS origin, site, obs_date, swc, ts, ta, p FROM tower_days
UNION ALL
SELECT 'network', network, site, obs_date, swc, ts, NULL, NULL FROM network_days
