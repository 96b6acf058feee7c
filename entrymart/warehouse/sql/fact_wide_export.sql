-- uses: fact_immigration, dim_country, dim_state, dim_travel_mode, dim_visa, port_places
SELECT f.*,
    (SELECT min(country_name) FROM dim_country WHERE country_code = origin_country_code) AS country_name,
    (SELECT min(state_name) FROM dim_state s WHERE s.state_code = us_state_code) AS state_name,
    (SELECT min(mode_name) FROM dim_travel_mode WHERE mode_id = travel_mode_code) AS mode_name,
    (SELECT min(v.visa_type) FROM dim_visa v WHERE visa_type_id = visa_type_code) AS visa_category,
    p.city_name AS port_city, p.state_code AS port_state
FROM fact_immigration f JOIN port_places p USING (port_code)
