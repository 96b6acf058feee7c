-- uses: fact_immigration
-- What compaction must leave in each partition, whatever the number of its files.
SELECT entry_year, entry_month, port_code, count(*) AS row_count, count(DISTINCT cicid) AS visits
FROM fact_immigration
GROUP BY ALL
