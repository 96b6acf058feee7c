-- uses: fact_immigration, dim_travel_mode
SELECT origin_country_code, travel_mode_code,
    (SELECT min(mode_name) FROM dim_travel_mode WHERE mode_id = travel_mode_code) AS mode_name,
    count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY origin_country_code) AS share_of_country
FROM fact_immigration
GROUP BY origin_country_code, travel_mode_code
