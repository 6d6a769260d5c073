-- The stations that no image can serve.
SELECT network, site,
    CASE WHEN start_date IS NULL OR end_date IS NULL OR end_date < start_date THEN 'unusable_period'
        WHEN NOT coalesce(isfinite(longitude) AND isfinite(latitude), false) THEN 'no_coordinates' END AS reason
FROM stations
WHERE reason IS NOT NULL
