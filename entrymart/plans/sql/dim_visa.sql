-- uses: dimension_editions
SELECT code AS visa_type_id, name AS visa_type FROM dimension_editions WHERE edition = 'old' AND label = 'I94VISA'
