-- Each tower's name and coordinates from its first attribute rows.
WITH firsts AS (
    SELECT site_id, variable_name, datavalue,
        CASE WHEN regexp_full_match(datavalue, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(datavalue AS DOUBLE)) THEN try_cast(datavalue AS DOUBLE) END AS number
    FROM site_attributes
    QUALIFY row_number() OVER (PARTITION BY site_id, variable_name ORDER BY line_no) = 1
)
SELECT site_id,
    nullif(max(datavalue) FILTER (variable_name = 'SITE_NAME'), '') AS site,
    max(number) FILTER (variable_name = 'LOCATION_LAT') AS latitude,
    max(number) FILTER (variable_name = 'LOCATION_LONG') AS longitude,
    site IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS complete
FROM firsts
GROUP BY site_id
