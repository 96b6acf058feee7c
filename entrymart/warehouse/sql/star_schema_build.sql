-- uses: star_cells
SELECT table_name, count(*) FILTER (is_key) AS row_count, count(DISTINCT cell) FILTER (is_key) AS distinct_keys,
    count(*) FILTER (cell IS NULL) AS null_cells
FROM star_cells
GROUP BY table_name
