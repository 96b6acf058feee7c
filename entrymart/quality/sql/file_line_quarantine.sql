-- uses: delivered_lines
SELECT source, file_name, line_no, line, len(fields)::INT AS field_count, fault
FROM delivered_lines
WHERE fault IS NOT NULL
