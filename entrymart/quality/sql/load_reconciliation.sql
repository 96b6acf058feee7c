-- uses: record_matches
SELECT try_cast(trunc(i94yr) AS INT) AS entry_year, try_cast(trunc(i94mon) AS INT) AS entry_month,
    sum(copies)::BIGINT AS raw_rows,
    sum(copies - is_staged::INT)::BIGINT AS removed_rows,
    count(*) FILTER (is_staged) AS staged_rows,
    count(*) FILTER (is_staged AND fact_rows = 0) AS rejected_rows,
    count(*) FILTER (fact_rows > 0) AS accepted_rows,
    sum(fact_rows)::BIGINT AS fact_rows
FROM record_matches
WHERE edition = 'old'
GROUP BY ALL
