-- The network's feature table, sampled at 50 m.
-- uses: network_site_catalog as places, scaled_looks as looks, look_features
SELECT * FROM look_features
