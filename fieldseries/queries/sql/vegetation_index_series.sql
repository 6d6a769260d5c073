-- Every station's daily masked and filled indices.
-- uses: stations as places, place_features
SELECT network, site, obs_date, ndvi, ndwi FROM place_features
