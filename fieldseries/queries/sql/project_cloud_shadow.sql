-- The blocks that are cloudy, and those that have a cloudy block towards the sun.
-- uses: flagged_pixels
WITH blocks AS (
    SELECT image_id, block_x, block_y, if(isfinite(solar_azimuth), radians(90 - solar_azimuth), NULL) AS angle,
        bool_or(cloud) AS cloudy
    FROM flagged_pixels
    GROUP BY ALL
), steps AS (
    SELECT *, unnest(generate_series(0, 10)) AS k FROM blocks
)
SELECT own.image_id, own.block_x, own.block_y, own.cloudy, bool_or(seen.cloudy) AS projected
FROM steps own JOIN blocks seen ON seen.image_id = own.image_id
    AND seen.block_x = own.block_x + coalesce(round(k * cos(own.angle)), 0)
    AND seen.block_y = own.block_y + coalesce(round(k * sin(own.angle)), 0)
GROUP BY ALL
