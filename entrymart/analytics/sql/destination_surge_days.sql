-- uses: fact_immigration
WITH days AS (
    SELECT us_state_code, arrival_date, count(*) AS arrivals
    FROM fact_immigration WHERE arrival_date IS NOT NULL GROUP BY ALL
)
SELECT today.*,
    coalesce(sum(earlier.arrivals) FILTER (earlier.arrival_date >= today.arrival_date - 28), 0)::BIGINT AS prior_28d,
    28 * today.arrivals / nullif(prior_28d, 0) AS ratio
FROM days today
JOIN days earlier ON earlier.us_state_code = today.us_state_code AND earlier.arrival_date < today.arrival_date
GROUP BY today.us_state_code, today.arrival_date, today.arrivals
HAVING today.arrivals >= 5 AND 14 * today.arrivals > prior_28d AND min(earlier.arrival_date) <= today.arrival_date - 28
