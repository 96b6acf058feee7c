-- uses: fact_immigration
SELECT port_code, (row_number() OVER (PARTITION BY port_code ORDER BY sum(n) DESC, airline, flight))::INT AS place,
    airline, flight, sum(n)::BIGINT AS arrivals, count(*) AS days_flown,
    first(arrival_date ORDER BY n DESC, arrival_date) AS peak_date, max(n) AS peak_arrivals
FROM (
    SELECT port_code, airline, ltrim(flight_number, '0') AS flight, arrival_date, count(*) AS n
    FROM fact_immigration
    WHERE arrival_date IS NOT NULL AND airline <> '' AND flight <> ''
    GROUP BY ALL
)
GROUP BY port_code, airline, flight
QUALIFY place <= 5
