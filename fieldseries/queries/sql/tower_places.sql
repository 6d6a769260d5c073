-- The tower catalog in the shape of the station list.
-- uses: tower_site_catalog
SELECT site_id AS network, * EXCLUDE (site_id) FROM tower_site_catalog
