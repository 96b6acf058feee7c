-- uses: fact_immigration, dim_country
SELECT *, arrivals / sum(arrivals) OVER () AS share,
    (row_number() OVER (ORDER BY arrivals DESC, country_name, origin_country_code))::INT AS place
FROM (
    SELECT origin_country_code,
        (SELECT min(country_name) FROM dim_country WHERE country_code = origin_country_code) AS country_name,
        count(*) AS arrivals
    FROM fact_immigration
    GROUP BY origin_country_code
)
