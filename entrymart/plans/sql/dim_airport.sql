WITH pieces AS (
    SELECT * EXCLUDE (iso_region, coordinates),
        string_split(nullif(iso_region, ''), '-')[2] AS state_code,
        string_split(nullif(coordinates, ''), ',')[1] AS latitude,
        string_split(nullif(coordinates, ''), ',')[2] AS longitude
    FROM airport_codes
), cleaned AS (
    SELECT * EXCLUDE (state_code, latitude, longitude),
        regexp_replace(COLUMNS(['state_code', 'latitude', 'longitude']), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM pieces
)
SELECT * FROM cleaned
EXCEPT
SELECT * FROM cleaned WHERE COLUMNS(*) IS NULL
