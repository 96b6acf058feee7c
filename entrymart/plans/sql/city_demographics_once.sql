-- uses: dim_port
SELECT *,
    (SELECT count(DISTINCT port_code) FROM dim_port p WHERE lower(city_name) = city_key AND p.state_code = c.state_code)
        AS ports
FROM (
    SELECT lower(city) AS city_key, state_code,
        max(COLUMNS(['male_population', 'female_population', 'total_population', 'number_of_veterans', 'foreign_born']))
    FROM city_demographics
    WHERE city IS NOT NULL AND state_code IS NOT NULL
    GROUP BY ALL
) c
