-- uses: codelist_editions
-- The rows of the five code dimensions under both editions, with the number that a code stands for.
SELECT DISTINCT edition, label, code,
    CASE WHEN regexp_full_match(code, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(code AS DOUBLE) END AS number,
    CASE
        WHEN label = 'I94PORT' THEN pieces[1]
        WHEN label = 'I94RES' AND starts_with(value, 'No Country') THEN 'NA'
        WHEN label = 'I94RES' THEN regexp_replace(value, '(INVALID|Collapsed).*', 'NA', 's')
        ELSE value
    END AS name,
    CASE WHEN label = 'I94PORT' THEN pieces[2] END AS state
FROM (
    SELECT *, [regexp_replace(p, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR p IN string_split(value, ',')] AS pieces
    FROM codelist_editions
)
WHERE (label <> 'I94PORT' OR len(pieces) > 1) AND (label <> 'I94ADDR' OR code <> '99')
