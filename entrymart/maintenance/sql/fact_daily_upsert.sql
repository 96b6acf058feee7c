-- uses: fact_filings, filing_days
SELECT f.* EXCLUDE (dtadfile), filed_date
FROM fact_filings f
LEFT JOIN filing_days USING (dtadfile)
JOIN (
    SELECT cicid, max(filed_date) AS latest FROM stage_immigration LEFT JOIN filing_days USING (dtadfile) GROUP BY cicid
) USING (cicid)
WHERE filed_date IS NOT DISTINCT FROM latest
