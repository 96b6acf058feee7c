-- uses: stage_immigration, filing_days
SELECT *, sum(records) OVER (ORDER BY delay_days) / sum(records) OVER () AS cumulative_share
FROM (
    SELECT (filed_date - arrdate)::INT AS delay_days, count(*) AS records
    FROM stage_immigration JOIN filing_days USING (dtadfile)
    WHERE arrdate IS NOT NULL
    GROUP BY ALL
)
