WITH cells AS (
    SELECT true AS is_text, * FROM (
        SELECT i94port, i94addr, dtadfile, visapost, occup, dtaddto, gender, insnum, airline, fltno, visatype
        FROM i94_records
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT false, * FROM (
        SELECT (COLUMNS('cicid|admnum|i94(yr|mon|cit|res|mode|bir|visa)|arrdate|depdate|biryear') + 0)::VARCHAR
        FROM i94_records
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
    count(cell) AS distinct_values,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
    (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE i94_records))
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY ALL
