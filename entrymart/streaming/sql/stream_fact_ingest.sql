-- uses: fact_immigration
SELECT * FROM fact_immigration
