-- uses: fact_immigration, dim_state
SELECT us_state_code, entry_year, entry_month,
    (SELECT min(state_name) FROM dim_state WHERE state_code = us_state_code) AS state_name,
    count(*) AS arrivals, count(DISTINCT origin_country_code) AS origin_countries
FROM fact_immigration
GROUP BY us_state_code, entry_year, entry_month
