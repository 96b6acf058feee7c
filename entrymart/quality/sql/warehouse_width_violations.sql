-- uses: star_cells
SELECT table_name, column_name, count(*) AS too_long_rows, max(strlen(cell))::INT AS max_bytes
FROM star_cells
WHERE strlen(cell) > 50
GROUP BY ALL
