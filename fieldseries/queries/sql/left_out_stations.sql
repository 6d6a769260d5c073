-- The stations missing from the network's catalog.
-- uses: network_days
SELECT *, 'no_daily_rows' AS reason
FROM (SELECT network, site FROM stations EXCEPT SELECT network, site FROM network_days)
UNION ALL
SELECT *, 'unlisted' FROM (SELECT network, site FROM sensor_readings EXCEPT SELECT network, site FROM stations)
