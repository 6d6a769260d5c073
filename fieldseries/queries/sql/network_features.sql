-- The network's feature table.
-- uses: network_site_catalog as places, place_features
SELECT obs_date, network, site, swc, own.ts, ta, p, vv, vh, ndvi, ndwi
FROM place_features LEFT JOIN network_days own USING (network, site, obs_date)
