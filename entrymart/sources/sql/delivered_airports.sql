-- uses: delivered_lines
SELECT * EXCLUDE (state_code, latitude, longitude),
    regexp_replace(COLUMNS(['state_code', 'latitude', 'longitude']), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
FROM (
    SELECT file_name, line_no, fault, fields[1] AS ident, fields[2] AS type, fields[3] AS name,
        doubles[4] AS elevation_ft, fields[5] AS continent, fields[6] AS country_code, fields[8] AS municipality,
        fields[9] AS gps_code, fields[10] AS iata_code, fields[11] AS local_code,
        string_split(fields[7], '-')[2] AS state_code,
        string_split(fields[12], ',')[1] AS latitude, string_split(fields[12], ',')[2] AS longitude
    FROM delivered_lines
    WHERE source = 'airports'
)
