-- uses: fact_immigration
SELECT entry_year, entry_month, port_code, count(*) AS row_count, min(cicid) AS min_cicid, max(cicid) AS max_cicid
FROM fact_immigration
GROUP BY ALL
