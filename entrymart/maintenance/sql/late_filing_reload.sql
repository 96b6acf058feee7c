-- uses: fact_filings, filing_days
SELECT entry_year, entry_month, port_code, count(*) AS row_count,
    count(*) FILTER (filed_date >= DATE '2017-01-01') > 0 AS reloaded
FROM fact_filings LEFT JOIN filing_days USING (dtadfile)
GROUP BY ALL
