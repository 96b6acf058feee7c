-- uses: fact_immigration
SELECT visa_type_code, travel_mode_code, len(days) AS stays, list_avg(days) AS mean_days,
    days[(len(days) + 1) // 2] AS median_days, days[(9 * len(days) + 9) // 10] AS p90_days, days[-1] AS max_days
FROM (
    SELECT visa_type_code, travel_mode_code, list_sort(list((departure_date - arrival_date)::INT)) AS days
    FROM fact_immigration
    WHERE departure_date >= arrival_date
    GROUP BY ALL
)
