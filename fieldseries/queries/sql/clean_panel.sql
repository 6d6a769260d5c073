-- The first valid row of each site and day in the panel file.
SELECT site, try_strptime(date_text, '%d/%m/%Y')::DATE AS obs_date, row_id,
    if(isfinite(COLUMNS(* EXCLUDE (row_id, date_text, site))), COLUMNS(* EXCLUDE (row_id, date_text, site)), NULL)
        AS "\0"
FROM model_panel
WHERE site != '' AND regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, obs_date ORDER BY row_id) = 1
