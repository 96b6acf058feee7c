-- uses: cleaned_records, dimension_editions
-- Every distinct cleaned record under both editions, with its copies and the dimension rows that it matches.
WITH numbers AS (SELECT edition, label, number, count(*) AS n FROM dimension_editions GROUP BY ALL),
codes AS (SELECT edition, label, code, count(*) AS n FROM dimension_editions GROUP BY ALL),
records AS (
    SELECT * EXCLUDE (some_value), some_value IS NOT NULL AS is_staged, unnest(['old', 'new']) AS edition
    FROM (
        SELECT *, count(*) AS copies
        FROM (SELECT *, coalesce(UNPACK(COLUMNS(*)::VARCHAR)) AS some_value FROM cleaned_records)
        GROUP BY ALL
    )
)
SELECT r.*,
    coalesce(country.n, 0) AS countries, coalesce(port.n, 0) AS ports, coalesce(state.n, 0) AS states,
    coalesce(visa.n, 0) AS visas, coalesce(mode.n, 0) AS modes,
    countries * ports * states * visas * modes AS fact_rows
FROM records r
LEFT JOIN numbers country ON country.edition = r.edition AND country.label = 'I94RES' AND country.number = i94res
LEFT JOIN codes port ON port.edition = r.edition AND port.label = 'I94PORT' AND port.code = i94port
LEFT JOIN codes state ON state.edition = r.edition AND state.label = 'I94ADDR' AND state.code = i94addr
LEFT JOIN numbers visa ON visa.edition = r.edition AND visa.label = 'I94VISA' AND visa.number = i94visa
LEFT JOIN numbers mode ON mode.edition = r.edition AND mode.label = 'I94MODE' AND mode.number = i94mode
