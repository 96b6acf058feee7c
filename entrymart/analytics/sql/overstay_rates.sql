-- uses: fact_immigration, allowed_days
SELECT origin_country_code, visa_type_code, count(*) AS admitted, count(departure_date) AS departed,
    count(*) FILTER (departure_date > allowed_until) AS left_late,
    count(*) FILTER (departure_date IS NULL AND allowed_until < DATE '2017-01-01') AS unresolved,
    left_late / nullif(departed, 0) AS late_rate
FROM fact_immigration JOIN allowed_days USING (entry_date)
GROUP BY origin_country_code, visa_type_code
