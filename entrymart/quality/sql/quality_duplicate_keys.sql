-- uses: star_cells
SELECT table_name, cell AS key_value, count(*) AS row_count
FROM star_cells
WHERE is_key AND table_name <> 'fact_immigration'
GROUP BY ALL
HAVING count(*) > 1 OR cell IS NULL
