-- The mask pixel by pixel: cloud or shadow, eroded by 2 cells and dilated by 5.
-- uses: project_cloud_shadow
WITH shaded AS (
    SELECT image_id, x, y, cloud, dark, dark AND projected AS shadow
    FROM flagged_pixels JOIN project_cloud_shadow USING (image_id, block_x, block_y)
), core AS (
    SELECT image_id, x, y FROM shaded
    EXCEPT
    SELECT image_id, x + dx, y + dy
    FROM (SELECT *, unnest(range(-2, 3)) AS dy FROM (SELECT *, unnest(range(-2, 3)) AS dx FROM shaded))
    WHERE NOT (cloud OR shadow) AND dx * dx + dy * dy <= 4
), grown AS (
    SELECT DISTINCT image_id, (x + dx)::INT AS x, (y + dy)::INT AS y, true AS masked
    FROM (SELECT *, unnest(range(-5, 6)) AS dy FROM (SELECT *, unnest(range(-5, 6)) AS dx FROM core))
    WHERE dx * dx + dy * dy <= 25
)
SELECT shaded.*, coalesce(masked, false) AS cloudmask FROM shaded LEFT JOIN grown USING (image_id, x, y)
