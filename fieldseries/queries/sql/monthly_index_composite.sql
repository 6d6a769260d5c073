-- One index map per grid and month.
-- uses: masked_index_rasters
SELECT grid_id, date_trunc('month', obs_date)::DATE AS month_start, x, y, count(*) AS looks,
    median(ndvi) AS ndvi_median, max(ndvi) AS ndvi_max, median(ndwi) AS ndwi_median
FROM masked_index_rasters JOIN pair_optical_scenes USING (image_id)
GROUP BY ALL
