-- One row per valid line and probe column.
-- uses: tower_data_lines
WITH texts AS (
    SELECT *, fields[field_no] AS field, try_cast(field AS DOUBLE) AS number
    FROM tower_data_lines JOIN tower_headers USING (file_path)
    WHERE obs_time IS NOT NULL AND family NOT IN ('time', 'unused')
)
SELECT file_path, site_id, obs_time, column_name,
    CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(number) AND number != -9999 THEN number END AS obs_value
FROM texts
