-- uses: fact_immigration, port_places
SELECT entry_year, entry_month, city_name, state_code, count(*) AS arrivals
FROM fact_immigration JOIN port_places USING (port_code)
WHERE entry_year IS NOT NULL AND entry_month IS NOT NULL
GROUP BY entry_year, entry_month, city_name, state_code
QUALIFY row_number() OVER (PARTITION BY entry_year, entry_month ORDER BY arrivals DESC, city_name, state_code) = 1
