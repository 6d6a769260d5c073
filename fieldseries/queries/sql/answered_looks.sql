-- The point answers for exactly the coordinates of each row of `places`.
-- uses: clean_point_samples
SELECT places.network, places.site, (time_ms, scene_id, answers.site) AS taken, answers.* EXCLUDE (site)
FROM clean_point_samples answers
    JOIN (SELECT DISTINCT site, product, scene_id, longitude, latitude FROM point_samples)
        USING (site, product, scene_id)
    JOIN places USING (longitude, latitude)
