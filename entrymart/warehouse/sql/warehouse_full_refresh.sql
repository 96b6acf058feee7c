-- uses: dim_travel_mode, dim_state, dim_visa, dim_port, dim_country, dim_airport, dim_city_demographics, fact_immigration
SELECT 'tbl_i94_data' AS target_table, count(*) AS row_count, count(DISTINCT t) AS distinct_rows, 19 AS column_count
FROM fact_immigration t
UNION ALL SELECT 'tbl_city_demographic_data', count(*), count(DISTINCT t), 8 FROM dim_city_demographics t
UNION ALL SELECT 'tbl_country_data', count(*), count(DISTINCT t), 2 FROM dim_country t
UNION ALL SELECT 'tbl_ports_data', count(*), count(DISTINCT t), 3 FROM dim_port t
UNION ALL SELECT 'tbl_state_data', count(*), count(DISTINCT t), 2 FROM dim_state t
UNION ALL SELECT 'tbl_travel_mode_data', count(*), count(DISTINCT t), 2 FROM dim_travel_mode t
UNION ALL SELECT 'tbl_visa_data', count(*), count(DISTINCT t), 2 FROM dim_visa t
UNION ALL SELECT 'tbl_airport_data', count(*), count(DISTINCT t), 13 FROM dim_airport t
