SELECT city_key, state_code, race, max("count") AS people, if(population > 0, people / population, NULL) AS share
FROM (
    SELECT *, lower(city) AS city_key, max(total_population) OVER (PARTITION BY lower(city), state_code) AS population
    FROM city_demographics
    WHERE city IS NOT NULL AND state_code IS NOT NULL
)
WHERE race IS NOT NULL
GROUP BY city_key, state_code, race, population
