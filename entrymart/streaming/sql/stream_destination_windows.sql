-- uses: cleaned_records, dim_state
SELECT i94addr AS state_code, arrdate - days_back::INT AS window_start, count(DISTINCT (cicid, arrdate)) AS arrivals
FROM (SELECT *, unnest(range(7)) AS days_back FROM cleaned_records)
WHERE cicid IS NOT NULL AND arrdate IS NOT NULL AND i94addr IN (SELECT state_code FROM dim_state)
GROUP BY ALL
