-- uses: dim_travel_mode, dim_state, dim_visa, dim_port, dim_country, dim_airport, dim_city_demographics, fact_immigration
-- Every cell of the eight tables, as text.
SELECT 'dim_travel_mode' AS table_name, column_name = 'mode_id' AS is_key, *
FROM dim_travel_mode UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_state', column_name = 'state_code', *
FROM dim_state UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_visa', column_name = 'visa_type_id', *
FROM dim_visa UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_port', column_name = 'port_code', *
FROM dim_port UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_country', column_name = 'country_code', *
FROM dim_country UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_airport', column_name = 'ident', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_airport) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_city_demographics', column_name = 'port_code', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_city_demographics) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_immigration', column_name = 'cicid', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_immigration) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
