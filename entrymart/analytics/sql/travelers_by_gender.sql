-- uses: fact_immigration
SELECT gender, count(*) AS arrivals, count(*) / sum(count(*)) OVER () AS share FROM fact_immigration GROUP BY gender
