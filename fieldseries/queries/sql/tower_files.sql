-- Every file of the download with the verdict on it.
-- uses: tower_sites, tower_headers
WITH files AS (
    SELECT file_path, string_split(string_split(file_path, '/')[-1], '_')[2] AS site_id,
        count(*) FILTER (line_no > 1) AS data_lines
    FROM tower_lines
    GROUP BY file_path
)
SELECT file_path, site_id,
    CASE WHEN NOT ends_with(file_path, '_METEO_01.csv') OR ends_with(file_path, 'VARINFO_METEO_01.csv') THEN 'ignored'
        WHEN file_path NOT IN (SELECT file_path FROM tower_headers WHERE family = 'time') THEN 'no_timestamp'
        WHEN file_path NOT IN (SELECT file_path FROM tower_headers WHERE family = 'p') THEN 'no_precipitation'
        WHEN site_id NOT IN (SELECT site_id FROM tower_sites WHERE complete) THEN 'no_site'
        ELSE 'accepted' END AS status,
    data_lines
FROM files
