-- uses: fact_immigration
WITH visits AS (
    SELECT min(visa_type_code) AS visa_type_code, min(arrival_date) AS arrival_date, max(departure_date) AS departure_date
    FROM fact_immigration
    WHERE cicid IS NOT NULL
    GROUP BY cicid
), stays AS (
    SELECT visa_type_code, coalesce(departure_date < DATE '2017-01-01', false) AS ended,
        (if(ended, departure_date, DATE '2016-12-31') - arrival_date)::INT AS stay_days
    FROM visits
    WHERE arrival_date < DATE '2017-01-01' AND (departure_date IS NULL OR departure_date >= arrival_date)
), days AS (
    SELECT visa_type_code, stay_days,
        (SELECT count(*) FROM stays o WHERE o.visa_type_code = s.visa_type_code AND o.stay_days >= s.stay_days) AS at_risk,
        count(*) FILTER (ended) AS departed, count(*) FILTER (NOT ended) AS still_open
    FROM stays s
    GROUP BY visa_type_code, stay_days
)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY visa_type_code ORDER BY stay_days) AS share_remaining
FROM days
