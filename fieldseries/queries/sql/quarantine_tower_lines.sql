-- The unreadable lines of accepted files.
-- uses: tower_data_lines
SELECT file_path, line_no, if(len(fields) = header_fields, 'bad_timestamp', 'field_count') AS reason,
    len(fields)::INT AS field_count, header_fields, line_text
FROM tower_data_lines
WHERE obs_time IS NULL
