-- The network's daily table.
-- uses: moisture_by_depth_layer
SELECT obs_date, network, site, swc, ts FROM moisture_by_depth_layer WHERE layer = 'surface'
