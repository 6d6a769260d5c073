-- Every station's daily radar backscatter.
-- uses: stations as places, place_days
SELECT network, site, obs_date, radar_image_id AS image_id, vv, vh FROM place_days
