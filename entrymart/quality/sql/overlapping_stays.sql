-- uses: fact_immigration
WITH stays AS (
    SELECT DISTINCT admission_number, arrival_date, departure_date FROM fact_immigration WHERE admission_number > 0
)
SELECT admission_number, entry.arrival_date, max(earlier.departure_date) AS present_until,
    (present_until - entry.arrival_date)::INT AS days_early
FROM (SELECT DISTINCT admission_number, arrival_date FROM stays) entry
JOIN stays earlier USING (admission_number)
WHERE earlier.arrival_date < entry.arrival_date AND earlier.departure_date > entry.arrival_date
GROUP BY admission_number, entry.arrival_date
