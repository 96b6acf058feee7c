-- uses: cleaned_records
SELECT i94port, arrdate AS arrival_date, count(DISTINCT cicid) AS visits, count(*) AS records
FROM cleaned_records
WHERE cicid IS NOT NULL AND i94port IS NOT NULL AND arrdate IS NOT NULL
GROUP BY ALL
