-- The data lines of accepted files; obs_time is null on invalid ones.
-- uses: tower_files
SELECT file_path, site_id, line_no, line_text, header_fields, string_split(line_text, ',') AS fields,
    CASE WHEN len(fields) = header_fields AND regexp_full_match(fields[field_no], '[0-9]{8}([01][0-9]|2[0-3])[0-9]{2}')
        THEN try_strptime(fields[field_no], '%Y%m%d%H%M') END AS obs_time
FROM tower_lines JOIN tower_files USING (file_path) JOIN tower_headers USING (file_path)
WHERE line_no > 1 AND status = 'accepted' AND family = 'time'
