-- uses: dimension_editions
SELECT code AS state_code, name AS state_name FROM dimension_editions WHERE edition = 'old' AND label = 'I94ADDR'
