-- uses: record_matches
SELECT cicid, i94res, i94port, i94mode, rows_before, rows_after,
    CASE WHEN rows_before = 0 THEN 'released' WHEN rows_after = 0 THEN 'withdrawn' ELSE 'recounted' END AS outcome
FROM (
    SELECT * EXCLUDE (edition, countries, ports, states, visas, modes, fact_rows),
        max(fact_rows) FILTER (edition = 'old') AS rows_before, max(fact_rows) FILTER (edition = 'new') AS rows_after
    FROM record_matches
    GROUP BY ALL
)
WHERE rows_before <> rows_after
