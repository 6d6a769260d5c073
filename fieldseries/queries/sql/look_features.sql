-- The network's feature table with the remote variables from `looks`.
-- uses: network_days, look_indices as indices, filled_indices
SELECT obs_date, network, site, swc, ts, ta, p, vv, vh, ndvi, ndwi
FROM look_days JOIN filled_indices USING (network, site, obs_date)
    LEFT JOIN network_days USING (network, site, obs_date)
