-- uses: dimension_editions
SELECT code AS country_code, name AS country_name FROM dimension_editions WHERE edition = 'old' AND label = 'I94RES'
