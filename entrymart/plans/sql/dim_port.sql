-- uses: dimension_editions
SELECT code AS port_code, name AS city_name, state AS state_code
FROM dimension_editions
WHERE edition = 'old' AND label = 'I94PORT'
