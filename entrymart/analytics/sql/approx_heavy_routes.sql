-- uses: fact_immigration
SELECT origin_country_code, port_code, us_state_code, count(*) AS arrivals
FROM fact_immigration
GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM fact_immigration)
