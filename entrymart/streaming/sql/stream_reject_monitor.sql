-- uses: record_matches
SELECT dtadfile, sum(copies)::BIGINT AS records,
    sum(if(countries = 0, copies, 0))::BIGINT AS bad_country, sum(if(ports = 0, copies, 0))::BIGINT AS bad_port,
    sum(if(states = 0, copies, 0))::BIGINT AS bad_state, sum(if(visas = 0, copies, 0))::BIGINT AS bad_visa,
    sum(if(modes = 0, copies, 0))::BIGINT AS bad_mode, sum(if(fact_rows = 0, copies, 0))::BIGINT AS rejected
FROM record_matches
WHERE edition = 'old'
GROUP BY dtadfile
