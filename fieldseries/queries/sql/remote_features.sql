-- Every station's daily series of all remote variables.
-- uses: stations as places, place_features
SELECT * EXCLUDE (legacy_ndvi) FROM place_features
