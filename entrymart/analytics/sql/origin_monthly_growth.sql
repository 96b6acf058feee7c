-- uses: fact_immigration
WITH months AS (
    SELECT origin_country_code, date_trunc('month', arrival_date)::DATE AS month_start, count(*) AS arrivals
    FROM fact_immigration WHERE arrival_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(p.arrivals, 0) AS previous_arrivals, (m.arrivals - p.arrivals) / p.arrivals AS growth,
    (rank() OVER (PARTITION BY m.month_start ORDER BY m.arrivals DESC))::INT AS place
FROM months m
LEFT JOIN months p ON p.origin_country_code = m.origin_country_code AND p.month_start + INTERVAL 1 MONTH = m.month_start
