-- uses: fact_immigration, dim_visa
SELECT visa_type_code, visa_type,
    (SELECT min(v.visa_type) FROM dim_visa v WHERE visa_type_id = visa_type_code) AS visa_category,
    count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY visa_type_code) AS share_of_category
FROM fact_immigration
GROUP BY visa_type_code, visa_type
