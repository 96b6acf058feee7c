-- The data lines of both kinds of delivery, split into fields. Empty fields are null.
SELECT *,
    [
        nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1)
    ] AS fields,
    [CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS INT) END FOR field IN fields] AS ints,
    [
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(field AS DOUBLE) END
        FOR field IN fields
    ] AS doubles
FROM (
    SELECT 'demographics' AS source, * FROM demographic_file_lines
    UNION ALL
    SELECT 'airports', * FROM airport_file_lines
)
WHERE line_no > 1 AND trim(line, ' ') <> ''
