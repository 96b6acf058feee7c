-- uses: fact_filings
SELECT * EXCLUDE (dtadfile) FROM fact_filings
