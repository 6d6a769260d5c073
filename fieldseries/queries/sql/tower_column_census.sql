-- How widely each header name occurs.
-- uses: tower_files
SELECT column_name, family, count(*) AS files, count(*) FILTER (status = 'accepted') AS accepted_files,
    count(DISTINCT site_id) AS sites
FROM tower_headers JOIN tower_files USING (file_path)
WHERE status != 'ignored'
GROUP BY ALL
