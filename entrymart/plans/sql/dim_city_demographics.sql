-- uses: stage_demographics, dim_port
SELECT port_code, city AS city_name, c.state_code,
    sum(male_population)::BIGINT AS male_population, sum(female_population)::BIGINT AS female_population,
    sum(total_population)::BIGINT AS total_population, sum(number_of_veterans)::BIGINT AS number_of_veterans,
    sum(foreign_born)::BIGINT AS num_foreign_born
FROM stage_demographics c
JOIN dim_port p ON lower(p.city_name) = lower(c.city) AND p.state_code = c.state_code
GROUP BY port_code, p.city_name, c.city, c.state_code
