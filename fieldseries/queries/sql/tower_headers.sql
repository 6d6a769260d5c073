-- Every distinct name in a file's header, with its first position and what it measures.
WITH names AS (
    SELECT file_path, string_split(line_text, ',') AS header, unnest(list_distinct(header)) AS column_name
    FROM tower_lines
    WHERE line_no = 1
)
SELECT file_path, column_name, list_position(header, column_name) AS field_no, len(header)::INT AS header_fields,
    CASE WHEN column_name = 'TIMESTAMP_START' THEN 'time'
        WHEN column_name = 'P' THEN 'p'
        WHEN column_name = 'TA' OR column_name LIKE 'TA\__' ESCAPE '\' THEN 'ta'
        WHEN column_name LIKE 'SWC\__' ESCAPE '\' THEN 'swc'
        WHEN column_name LIKE 'TS\__' ESCAPE '\' THEN 'ts'
        ELSE 'unused' END AS family
FROM names
