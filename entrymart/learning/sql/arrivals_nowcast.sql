-- uses: cleaned_records, filing_days
WITH visits AS (
    SELECT min(arrdate) AS arrival_date, min(filed_date) - min(arrdate) AS delay, DATE '2016-12-31' - min(arrdate) AS age
    FROM cleaned_records JOIN filing_days USING (dtadfile)
    WHERE cicid IS NOT NULL AND filed_date <= DATE '2016-12-31' AND arrdate <= DATE '2016-12-31'
    GROUP BY cicid
)
SELECT *, filed_visits / completeness AS expected_visits
FROM (
    SELECT arrival_date, count(*) AS filed_visits,
        (SELECT nullif(avg((old.delay <= recent.age)::INT), 0) FROM visits old WHERE old.age >= 120) AS completeness
    FROM visits recent
    WHERE age < 120
    GROUP BY arrival_date, age
)
