-- uses: arrivals_per_resident
WITH observations AS (
    UNPIVOT (
        SELECT arrivals, c.* EXCLUDE (city_key, state_code, ports)
        FROM arrivals_per_resident JOIN city_demographics_once c USING (city_key, state_code)
    ) ON COLUMNS(* EXCLUDE arrivals) INTO NAME figure VALUE people
)
SELECT figure, count(people) AS cities,
    if(count(DISTINCT people) > 1 AND count(DISTINCT arrivals) > 1, corr(arrivals, people), NULL) AS correlation
FROM unnest(['male_population', 'female_population', 'total_population', 'number_of_veterans', 'foreign_born']) f(figure)
LEFT JOIN observations USING (figure)
GROUP BY figure
