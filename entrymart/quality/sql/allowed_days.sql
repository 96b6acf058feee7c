-- Each text in dtaddto that is a real date.
SELECT dtaddto AS entry_date, try_strptime(dtaddto, '%m%d%Y')::DATE AS allowed_until
FROM (SELECT DISTINCT dtaddto FROM i94_records)
WHERE regexp_full_match(dtaddto, '\d{8}') AND year(allowed_until) >= 1
