-- uses: traveler_linkage, cleaned_records
WITH arrivals AS (
    SELECT traveler_id, arrdate, date_trunc('month', min(arrdate) OVER (PARTITION BY traveler_id))::DATE AS first_month
    FROM cleaned_records JOIN traveler_linkage USING (cicid)
    WHERE arrdate IS NOT NULL
), cohorts AS (
    SELECT first_month, count(DISTINCT traveler_id) AS people FROM arrivals GROUP BY first_month
)
SELECT first_month, date_diff('month', first_month, arrdate)::INT AS months_later,
    count(DISTINCT traveler_id) AS travelers, travelers / people AS share
FROM arrivals JOIN cohorts USING (first_month)
GROUP BY first_month, months_later, people
