-- Images, stored pixels and dropped repeats per product and day.
-- uses: dated_scenes
WITH stored AS (
    SELECT image_id, count(DISTINCT (x, y)) AS kept, count(*) - kept AS dropped
    FROM pixels JOIN scenes USING (image_id) JOIN grids USING (grid_id)
    GROUP BY image_id
)
SELECT product, obs_date, count(*) AS images, count(*) FILTER (kept IS NULL) AS empty_images,
    coalesce(sum(kept), 0)::BIGINT AS cells, coalesce(sum(dropped), 0)::BIGINT AS repeated_rows
FROM dated_scenes LEFT JOIN stored USING (image_id)
GROUP BY ALL
