-- uses: fact_immigration, allowed_days
SELECT 'departure_before_arrival' AS rule_name, count(*) AS checked_rows,
    count(*) FILTER (departure_date < arrival_date) AS failed_rows
FROM fact_immigration WHERE departure_date IS NOT NULL AND arrival_date IS NOT NULL
UNION ALL
SELECT 'period_mismatch', count(*),
    count(*) FILTER (year(arrival_date) <> entry_year OR month(arrival_date) <> entry_month)
FROM fact_immigration WHERE arrival_date IS NOT NULL AND entry_year IS NOT NULL AND entry_month IS NOT NULL
UNION ALL
SELECT 'negative_age', count(*), count(*) FILTER (age < 0)
FROM fact_immigration WHERE age IS NOT NULL
UNION ALL
SELECT 'age_mismatch', count(*), count(*) FILTER (entry_year::BIGINT - birth_year - age NOT IN (0, 1))
FROM fact_immigration WHERE entry_year IS NOT NULL AND birth_year IS NOT NULL AND age IS NOT NULL
UNION ALL
SELECT 'entry_date_unreadable', count(*), count(*) FILTER (entry_date <> 'D/S' AND allowed_until IS NULL)
FROM fact_immigration LEFT JOIN allowed_days USING (entry_date) WHERE entry_date IS NOT NULL
