-- uses: dimension_editions
SELECT code AS mode_id, name AS mode_name FROM dimension_editions WHERE edition = 'old' AND label = 'I94MODE'
