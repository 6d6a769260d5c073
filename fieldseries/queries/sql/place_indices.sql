-- Each place's unfilled daily indices, one row per index.
-- uses: place_days, cloud_mask
SELECT network, site, obs_date, unnest(['ndvi', 'ndwi', 'legacy_ndvi']) AS index_name,
    unnest([
        if(cloudmask, NULL, (b8 - b4) / nullif(b8 + b4, 0)),
        if(cloudmask, NULL, (b8a - b11) / nullif(b8a + b11, 0)),
        if(obs_date = end_date, NULL, (b8 - b4) / nullif(b8 + b4, 0))
    ]) AS seen
FROM place_days LEFT JOIN place_samples USING (network, site, obs_date, image_id)
    LEFT JOIN cloud_mask USING (image_id, x, y)
