-- uses: fact_immigration
WITH stays AS (
    SELECT * FROM fact_immigration
    WHERE arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)
), days AS (
    SELECT us_state_code, on_date, coalesce(arrived, 0) AS arrived, coalesce(departed, 0) AS departed
    FROM (SELECT us_state_code, arrival_date AS on_date, count(*) AS arrived FROM stays GROUP BY ALL)
    FULL JOIN (SELECT us_state_code, departure_date AS on_date, count(*) AS departed FROM stays GROUP BY ALL)
        USING (us_state_code, on_date)
    WHERE on_date IS NOT NULL
)
SELECT *, (sum(arrived - departed) OVER (PARTITION BY us_state_code ORDER BY on_date))::BIGINT AS present FROM days
