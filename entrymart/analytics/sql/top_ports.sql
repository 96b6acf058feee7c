-- uses: fact_immigration, port_places
SELECT (row_number() OVER (ORDER BY count(*) DESC, port_code))::INT AS place, port_code, city_name, state_code,
    count(*) AS arrivals, count(*) / sum(count(*)) OVER () AS share
FROM fact_immigration JOIN port_places USING (port_code)
GROUP BY port_code, city_name, state_code
QUALIFY place <= 10
