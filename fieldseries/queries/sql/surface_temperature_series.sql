-- Every station's daily land-surface temperature.
-- uses: stations as places, place_days
SELECT network, site, obs_date, thermal_image_id AS image_id, ts FROM place_days
