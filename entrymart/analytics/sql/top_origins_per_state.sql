-- uses: fact_immigration
SELECT us_state_code, entry_year, entry_month,
    (row_number() OVER (state_month ORDER BY count(*) DESC, origin_country_code))::INT AS place,
    origin_country_code, count(*) AS arrivals, count(*) / sum(count(*)) OVER state_month AS share
FROM fact_immigration
WHERE entry_year IS NOT NULL AND entry_month IS NOT NULL
GROUP BY us_state_code, entry_year, entry_month, origin_country_code
WINDOW state_month AS (PARTITION BY us_state_code, entry_year, entry_month)
QUALIFY place <= 3
