-- Every station's daily air temperature, precipitation and dry days.
-- uses: stations as places, place_days
SELECT network, site, obs_date, ta, p, dd FROM place_days
