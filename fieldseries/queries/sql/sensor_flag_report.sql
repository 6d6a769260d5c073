-- Quality codes per network and variable.
WITH pieces AS (
    SELECT *, count(*) OVER (PARTITION BY network, variable_name) AS all_readings,
        list_distinct([trim(piece, ' ') FOR piece IN string_split(flag, ',') IF trim(piece, ' ') != '']) AS codes
    FROM sensor_readings
), coded AS (
    SELECT *, unnest(if(len(codes) > 0, codes, ['(none)'])) AS code FROM pieces
)
SELECT network, variable_name, code, count(*) AS readings, count(*) FILTER (flag IS DISTINCT FROM 'G') AS discarded,
    count(DISTINCT sensor_id) AS sensors, count(*) / max(all_readings) AS share
FROM coded
GROUP BY ALL
