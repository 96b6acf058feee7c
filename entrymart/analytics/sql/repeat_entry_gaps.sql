-- uses: fact_immigration
WITH admissions AS (
    SELECT admission_number, list_sort(list(DISTINCT arrival_date)) AS days, count(DISTINCT port_code) AS ports
    FROM fact_immigration
    WHERE arrival_date IS NOT NULL AND admission_number > 0
    GROUP BY ALL
)
SELECT admission_number, len(days) AS entries, days[1] AS first_entry, days[-1] AS last_entry,
    list_min(gaps)::INT AS shortest_gap, list_max(gaps)::INT AS longest_gap, ports
FROM (SELECT *, [days[i + 1] - days[i] FOR i IN range(1, len(days))] AS gaps FROM admissions)
WHERE len(days) > 1
