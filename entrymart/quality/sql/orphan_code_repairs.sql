-- uses: record_matches, dim_port, dim_state
WITH tidied AS (
    SELECT *,
        upper(regexp_replace(i94port, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS port,
        upper(regexp_replace(i94addr, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM record_matches
    WHERE edition = 'old'
), judged AS (
    SELECT *, port IN (SELECT port_code FROM dim_port) AS port_known,
        state IN (SELECT state_code FROM dim_state) AS state_known
    FROM tidied
)
SELECT lookup, filed_value, repaired_code, count(*) AS records,
    count(*) FILTER (port_known AND state_known AND countries * visas * modes > 0) AS releasable
FROM (
    SELECT 'port' AS lookup, i94port AS filed_value, port AS repaired_code, * FROM judged WHERE ports = 0 AND port_known
    UNION ALL
    SELECT 'state', i94addr, state, * FROM judged WHERE states = 0 AND state_known
)
GROUP BY ALL
