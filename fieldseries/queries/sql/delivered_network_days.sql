-- The network's daily table with the time of each day's latest delivery.
-- uses: network_days
SELECT network, site, obs_date, swc, ts, max(delivered_at) AS last_delivered_at
FROM network_days LEFT JOIN dated_readings USING (network, site, obs_date)
GROUP BY ALL
