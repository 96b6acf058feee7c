-- uses: codelist_editions
SELECT label, line_no, code, value FROM codelist_editions WHERE edition = 'old'
