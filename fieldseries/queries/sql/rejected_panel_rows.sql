-- The panel file's invalid and superseded rows.
-- uses: clean_panel
SELECT *,
    CASE WHEN site IS NULL OR site = '' THEN 'no_site'
        WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND try_strptime(date_text, '%d/%m/%Y') IS NOT NULL THEN 'superseded'
        ELSE 'bad_date' END AS reason
FROM model_panel
WHERE row_id NOT IN (SELECT row_id FROM clean_panel)
