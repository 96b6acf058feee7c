-- uses: fact_immigration
SELECT entry_year, entry_month, count(*) AS row_count, count(DISTINCT cicid) AS visits,
    count(DISTINCT port_code) AS ports, max(arrival_date) AS last_arrival
FROM fact_immigration
GROUP BY ALL
