-- uses: dim_airport
SELECT level, continent,
    if(level <> 'continent', country_code, NULL) AS country_code,
    if(level = 'city', state_code, NULL) AS state_code,
    if(level = 'city', municipality, NULL) AS municipality,
    count(*) AS airports, count(*) FILTER (type = 'large_airport') AS large_airports,
    count(nullif(iata_code, '')) AS with_iata
FROM (SELECT *, unnest(['continent', 'country', 'city']) AS level FROM dim_airport)
GROUP BY ALL
