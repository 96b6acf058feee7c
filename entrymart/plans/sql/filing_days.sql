-- Each text in dtadfile that is a real date.
SELECT dtadfile, try_strptime(dtadfile, '%Y%m%d')::DATE AS filed_date
FROM (SELECT DISTINCT dtadfile FROM i94_records)
WHERE regexp_full_match(dtadfile, '\d{8}') AND year(filed_date) >= 1
