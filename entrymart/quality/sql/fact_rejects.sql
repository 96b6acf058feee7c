-- uses: record_matches
SELECT cicid, arrdate, i94res, i94port, i94addr, i94visa, i94mode,
    concat_ws(
        ',', if(countries = 0, 'country', NULL), if(ports = 0, 'port', NULL), if(states = 0, 'state', NULL),
        if(visas = 0, 'visa', NULL), if(modes = 0, 'mode', NULL)
    ) AS reasons
FROM record_matches
WHERE edition = 'old' AND is_staged AND fact_rows = 0
