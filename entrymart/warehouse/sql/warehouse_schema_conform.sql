-- uses: dim_travel_mode, dim_state, dim_visa, dim_port, dim_country, dim_airport, dim_city_demographics, fact_immigration, allowed_days
WITH star_rows AS MATERIALIZED (
    -- Every row as a list of column names and one of values as text. The key comes first.
    SELECT row_number() OVER () AS row_id, *
    FROM (
        SELECT 'dim_travel_mode' AS table_name, struct_keys(t) AS names, [*COLUMNS(*)] AS cells FROM dim_travel_mode t
        UNION ALL SELECT 'dim_state', struct_keys(t), [*COLUMNS(*)] FROM dim_state t
        UNION ALL SELECT 'dim_visa', struct_keys(t), [*COLUMNS(*)] FROM dim_visa t
        UNION ALL SELECT 'dim_port', struct_keys(t), [*COLUMNS(*)] FROM dim_port t
        UNION ALL SELECT 'dim_country', struct_keys(t), [*COLUMNS(*)] FROM dim_country t
        UNION ALL SELECT 'dim_airport', struct_keys(t), [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_airport) t
        UNION ALL SELECT 'dim_city_demographics', struct_keys(t), [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_city_demographics) t
        UNION ALL SELECT 'fact_immigration', struct_keys(t), [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_immigration) t
    )
), cut AS (
    SELECT * EXCLUDE (cell),
        CASE WHEN strlen(cell) > 50 THEN list_max([left(cell, n) FOR n IN range(51) IF strlen(left(cell, n)) <= 50])
            ELSE cell END AS short,
        column_name IN (
            'male_population', 'female_population', 'total_population', 'number_of_veterans', 'num_foreign_born'
        ) AS is_sum,
        CASE WHEN is_sum OR column_name = 'elevation_ft' THEN try_cast(cell AS DOUBLE) END AS number
    FROM (
        SELECT row_id, table_name, unnest(range(len(names))) AS place, unnest(names) AS column_name, unnest(cells) AS cell
        FROM star_rows
    )
), staying AS (
    SELECT row_id, first(short ORDER BY place) AS key_value, list((short IS NULL, number, short) ORDER BY place) AS rank
    FROM cut
    GROUP BY table_name, row_id
    QUALIFY table_name = 'fact_immigration'
        OR (key_value IS NOT NULL AND row_number() OVER (PARTITION BY table_name, key_value ORDER BY rank) = 1)
), converted AS (
    SELECT table_name, replace(column_name, 'visa_type_code', 'visa_category_code') AS stored_name,
        CASE
            WHEN is_sum THEN try_cast(short AS INT)::VARCHAR
            WHEN number = 0 THEN '0.0'
            WHEN column_name = 'entry_date' THEN allowed_until::VARCHAR
            ELSE short
        END AS stored,
        NOT is_sum AND column_name NOT IN (
            'elevation_ft', 'cicid', 'entry_year', 'entry_month', 'arrival_date', 'departure_date', 'age', 'birth_year',
            'entry_date', 'admission_number'
        ) AS is_text
    FROM cut SEMI JOIN staying USING (row_id) LEFT JOIN allowed_days ON short = entry_date
)
SELECT table_name, stored_name AS column_name, count(*) AS row_count, count(*) - count(stored) AS null_rows,
    count(DISTINCT stored) AS distinct_values, sum(coalesce(strlen(stored), 0)) FILTER (is_text)::BIGINT AS text_bytes
FROM converted
GROUP BY table_name, stored_name
