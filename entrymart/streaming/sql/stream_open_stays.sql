-- uses: cleaned_records
SELECT cicid, min(arrdate) AS arrival_date, count(*) AS records
FROM cleaned_records
WHERE cicid IS NOT NULL
GROUP BY cicid
HAVING count(depdate) = 0 AND count(arrdate) > 0
