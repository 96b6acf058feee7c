-- uses: fact_immigration, dim_travel_mode, dim_state, dim_visa, dim_port, dim_country
SELECT *, fact_codes <= dimension_codes AS within_dimension
FROM (
    SELECT 'country' AS lookup,
        (SELECT count(DISTINCT [i94res]) FROM stage_immigration) AS staged_values,
        (SELECT count(DISTINCT origin_country_code) FROM fact_immigration) AS fact_codes,
        (SELECT count(DISTINCT country_code) FROM dim_country) AS dimension_codes
    UNION ALL SELECT 'port',
        (SELECT count(DISTINCT [i94port]) FROM stage_immigration),
        (SELECT count(DISTINCT port_code) FROM fact_immigration),
        (SELECT count(DISTINCT port_code) FROM dim_port)
    UNION ALL SELECT 'state',
        (SELECT count(DISTINCT [i94addr]) FROM stage_immigration),
        (SELECT count(DISTINCT us_state_code) FROM fact_immigration),
        (SELECT count(DISTINCT state_code) FROM dim_state)
    UNION ALL SELECT 'visa',
        (SELECT count(DISTINCT [i94visa]) FROM stage_immigration),
        (SELECT count(DISTINCT visa_type_code) FROM fact_immigration),
        (SELECT count(DISTINCT visa_type_id) FROM dim_visa)
    UNION ALL SELECT 'mode',
        (SELECT count(DISTINCT [i94mode]) FROM stage_immigration),
        (SELECT count(DISTINCT travel_mode_code) FROM fact_immigration),
        (SELECT count(DISTINCT mode_id) FROM dim_travel_mode)
)
