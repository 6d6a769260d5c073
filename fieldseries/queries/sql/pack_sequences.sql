-- Each site's prepared days as ordered arrays.
-- uses: prepared_days
SELECT site, split, list([ts, ta, p, vv, vh, ndvi, ndwi] ORDER BY step_no) AS features,
    list(target ORDER BY step_no) AS targets, list(observed ORDER BY step_no) AS observed
FROM prepared_days
GROUP BY site, split
