-- uses: fact_immigration, dim_port
SELECT port_code, us_state_code, count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS share_of_port,
    count(*) / sum(count(*)) OVER (PARTITION BY us_state_code) AS share_of_state,
    EXISTS (FROM dim_port p WHERE p.port_code = f.port_code AND p.state_code = f.us_state_code) AS same_state
FROM fact_immigration f
GROUP BY port_code, us_state_code
