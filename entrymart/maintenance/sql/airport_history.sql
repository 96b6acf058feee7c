-- uses: delivered_airports
WITH delivered AS (
    SELECT * EXCLUDE (line_no, fault),
        (
            type, name, elevation_ft, continent, country_code, municipality, gps_code, iata_code, local_code,
            state_code, latitude, longitude
        ) AS content
    FROM delivered_airports
    WHERE fault IS NULL AND ident IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ident, file_name)
), changes AS (
    SELECT * FROM delivered QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY ident ORDER BY file_name)
)
SELECT * EXCLUDE (file_name, content), (row_number() OVER in_order)::INT AS "version", file_name AS valid_from,
    lead(file_name) OVER in_order AS valid_until
FROM changes
WINDOW in_order AS (PARTITION BY ident ORDER BY file_name)
