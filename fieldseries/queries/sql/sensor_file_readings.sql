-- The readable lines of a sensor download, with what their file's name and header say.
WITH split AS (
    SELECT file_path, line_no, regexp_extract_all(line_text, '[^ \t]+') AS fields,
        [
            if(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
            FOR field IN fields
        ] AS numbers
    FROM sensor_lines
), sensors AS (
    SELECT file_path, string_split(string_split(file_path, '/')[-1], '_') AS tokens, fields[2] AS network,
        fields[3] AS site, numbers[4] AS latitude, numbers[5] AS longitude, numbers[7] AS depth_from,
        numbers[8] AS depth_to
    FROM split
    WHERE line_no = 1 AND ends_with(file_path, '.stm') AND len(tokens) >= 5
        AND list_count([latitude, longitude, depth_from, depth_to]) = 4
)
SELECT file_path, line_no, network, site, latitude, longitude,
    CASE tokens[4] WHEN 'sm' THEN 'soil_moisture' WHEN 'ts' THEN 'soil_temperature' WHEN 'ta' THEN 'air_temperature'
        WHEN 'sd' THEN 'snow_depth' ELSE tokens[4] END AS variable_name,
    depth_from, depth_to, try_strptime(fields[1] || ' ' || fields[2], '%Y/%m/%d %H:%M') AS obs_time,
    numbers[3] AS obs_value, fields[4] AS flag
FROM split JOIN sensors USING (file_path)
WHERE line_no > 1 AND flag IS NOT NULL AND strftime(obs_time, '%Y/%m/%d %H:%M') = fields[1] || ' ' || fields[2]
