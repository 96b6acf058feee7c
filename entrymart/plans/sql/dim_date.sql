-- uses: fact_immigration, allowed_days
SELECT calendar_date, year(calendar_date)::INT AS "year", quarter(calendar_date)::INT AS "quarter",
    month(calendar_date)::INT AS "month", isoyear(calendar_date)::INT AS iso_year, week(calendar_date)::INT AS iso_week,
    isodow(calendar_date)::INT AS iso_weekday, year(calendar_date + INTERVAL 3 MONTH)::INT AS fiscal_year
FROM (
    SELECT DISTINCT unnest([arrival_date, departure_date, allowed_until]) AS calendar_date
    FROM fact_immigration LEFT JOIN allowed_days USING (entry_date)
)
WHERE calendar_date IS NOT NULL
