-- uses: dim_travel_mode, dim_state, dim_visa, dim_port, dim_country, dim_airport, dim_city_demographics, fact_immigration
SELECT 'non_empty' AS check_name, subject, observed, observed > 0 AS passed
FROM (
    SELECT 'dim_travel_mode' AS subject, count(*) AS observed FROM dim_travel_mode
    UNION ALL SELECT 'dim_state', count(*) FROM dim_state
    UNION ALL SELECT 'dim_visa', count(*) FROM dim_visa
    UNION ALL SELECT 'dim_port', count(*) FROM dim_port
    UNION ALL SELECT 'dim_country', count(*) FROM dim_country
    UNION ALL SELECT 'dim_airport', count(*) FROM dim_airport
    UNION ALL SELECT 'dim_city_demographics', count(*) FROM dim_city_demographics
    UNION ALL SELECT 'fact_immigration', count(*) FROM fact_immigration
)
UNION ALL
SELECT 'valid_codes', subject, observed, observed = 0
FROM (
    SELECT 'origin_country_code' AS subject, count(*) AS observed
    FROM fact_immigration ANTI JOIN dim_country ON origin_country_code = country_code
    UNION ALL SELECT 'port_code', count(*) FROM fact_immigration ANTI JOIN dim_port USING (port_code)
    UNION ALL SELECT 'us_state_code', count(*) FROM fact_immigration ANTI JOIN dim_state ON us_state_code = state_code
    UNION ALL SELECT 'visa_type_code', count(*) FROM fact_immigration ANTI JOIN dim_visa ON visa_type_code = visa_type_id
    UNION ALL SELECT 'travel_mode_code', count(*)
    FROM fact_immigration ANTI JOIN dim_travel_mode ON travel_mode_code = mode_id
)
