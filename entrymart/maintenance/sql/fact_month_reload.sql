-- uses: fact_filings
SELECT entry_year, entry_month, port_code, count(*) AS row_count, count(departure_date) AS with_departure
FROM fact_filings
WHERE dtadfile < '20160701' OR (entry_year = 2016 AND entry_month = 6)
GROUP BY ALL
