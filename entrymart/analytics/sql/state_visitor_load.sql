-- uses: fact_immigration, dim_state, city_demographics_once, dim_airport
SELECT *, if(urban_population > 0, 1000 * arrivals / urban_population, NULL) AS per_1000_residents
FROM (
    SELECT state_code,
        (SELECT count(*) FROM fact_immigration WHERE us_state_code = s.state_code) AS arrivals,
        (SELECT count(*) FROM city_demographics_once c WHERE c.state_code = s.state_code) AS cities,
        (SELECT sum(total_population)::BIGINT FROM city_demographics_once c WHERE c.state_code = s.state_code)
            AS urban_population,
        (SELECT count(DISTINCT ident) FROM dim_airport a WHERE country_code = 'US' AND a.state_code = s.state_code)
            AS airports
    FROM (SELECT DISTINCT state_code FROM dim_state) s
)
