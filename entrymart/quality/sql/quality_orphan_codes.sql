-- uses: record_matches
WITH staged AS (SELECT * FROM record_matches WHERE edition = 'old' AND is_staged)
SELECT *, count(*) AS records
FROM (
    SELECT 'country' AS lookup, i94res AS number_value, NULL::VARCHAR AS text_value FROM staged WHERE countries = 0
    UNION ALL SELECT 'visa', i94visa, NULL FROM staged WHERE visas = 0
    UNION ALL SELECT 'mode', i94mode, NULL FROM staged WHERE modes = 0
    UNION ALL SELECT 'port', NULL, i94port FROM staged WHERE ports = 0
    UNION ALL SELECT 'state', NULL, i94addr FROM staged WHERE states = 0
)
GROUP BY ALL
