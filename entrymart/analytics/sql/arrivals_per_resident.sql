-- uses: fact_immigration, port_places, city_demographics_once
SELECT city_key, state_code, arrivals, total_population, foreign_born,
    if(total_population > 0, 1000 * arrivals / total_population, NULL) AS per_1000_residents,
    if(total_population > 0, foreign_born / total_population, NULL) AS foreign_born_share
FROM (
    SELECT lower(city_name) AS city_key, state_code, count(*) AS arrivals
    FROM fact_immigration JOIN port_places USING (port_code)
    GROUP BY ALL
)
LEFT JOIN city_demographics_once USING (city_key, state_code)
