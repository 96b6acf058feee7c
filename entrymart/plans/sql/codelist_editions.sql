-- The entries of the current and of the revised code list.
WITH texts AS (
    SELECT 'old' AS edition, string_agg(line, chr(10) ORDER BY line_no) AS text, list(line_no ORDER BY line_no) AS numbers
    FROM label_lines
    UNION ALL
    SELECT 'new', string_agg(line, chr(10) ORDER BY line_no), list(line_no ORDER BY line_no)
    FROM revised_label_lines
), sections AS (
    SELECT edition, label, numbers,
        len(string_split(text[:strpos(text, label)], chr(10))) - 1 AS lines_before,
        string_split(split_part(text[strpos(text, label):], ';', 1), chr(10)) AS lines
    FROM (SELECT *, unnest(['I94MODE', 'I94VISA', 'I94ADDR', 'I94PORT', 'I94RES']) AS label FROM texts)
    WHERE contains(text, label)
), section_lines AS (
    SELECT edition, label, unnest(numbers[lines_before + 1:lines_before + len(lines)]) AS line_no, unnest(lines) AS line
    FROM sections
), entries AS (
    SELECT edition, label, line_no,
        [
            regexp_replace(side, '^[\pZ\t-\r\x85]*''*[\pZ\t-\r\x85]*|[\pZ\t-\r\x85]*''*[\pZ\t-\r\x85]*$', '', 'g')
            FOR side IN string_split(line, '=')
        ] AS sides
    FROM section_lines
)
SELECT edition, label, line_no, sides[1] AS code, sides[2] AS value FROM entries WHERE len(sides) = 2
