-- uses: fact_immigration
SELECT port_code, sum(n)::BIGINT AS arrivals, count(*) AS airlines,
    first(airline ORDER BY n DESC, airline) AS top_airline, max(share) AS top_share, sum(share * share) AS concentration
FROM (
    SELECT port_code, airline, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS share
    FROM fact_immigration
    WHERE airline <> ''
    GROUP BY port_code, airline
)
GROUP BY port_code
