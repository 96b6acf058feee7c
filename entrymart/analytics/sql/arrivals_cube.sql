-- uses: fact_immigration
SELECT us_state_code, origin_country_code, visa_type_code, travel_mode_code, count(*) AS arrivals,
    count(DISTINCT admission_number) FILTER (admission_number > 0) AS admissions, count(departure_date) AS with_departure
FROM fact_immigration
GROUP BY CUBE (us_state_code, origin_country_code, visa_type_code, travel_mode_code)
HAVING count(*) > 0
