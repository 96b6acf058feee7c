-- uses: fact_immigration
SELECT visa_type_code, CASE WHEN age >= 90 THEN 90 WHEN age >= 0 THEN age // 10 * 10 END AS age_from,
    count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female,
    count(*) FILTER (gender IS NULL OR gender NOT IN ('M', 'F')) AS other_or_unknown
FROM fact_immigration
GROUP BY ALL
