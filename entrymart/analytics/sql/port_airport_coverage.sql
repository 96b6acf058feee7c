-- uses: fact_immigration, dim_port, dim_airport
SELECT p.port_code, p.city_name, p.state_code, count(DISTINCT ident) AS airports,
    count(DISTINCT ident) FILTER (type = 'large_airport') AS large_airports,
    min(ident) FILTER (iata_code = p.port_code) AS code_match_ident,
    (SELECT count(*) FROM fact_immigration f WHERE f.port_code = p.port_code) AS arrivals
FROM dim_port p
LEFT JOIN dim_airport a
    ON a.country_code = 'US' AND a.state_code = p.state_code AND lower(a.municipality) = lower(p.city_name)
GROUP BY p.port_code, p.city_name, p.state_code
