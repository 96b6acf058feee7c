-- uses: fact_immigration
SELECT port_code, arrival_date, count(*) AS arrivals,
    sum(count(*)) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS mean_7d,
    (sum(count(*)) OVER days)::BIGINT AS running_total
FROM fact_immigration
WHERE arrival_date IS NOT NULL
GROUP BY port_code, arrival_date
WINDOW days AS (PARTITION BY port_code ORDER BY arrival_date)
