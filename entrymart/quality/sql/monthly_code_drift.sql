-- uses: fact_immigration
WITH codes AS (
    UNPIVOT (
        SELECT entry_year, entry_month, origin_country_code AS country, port_code AS port, us_state_code AS state,
            visa_type_code AS visa, travel_mode_code AS mode
        FROM fact_immigration
        WHERE entry_year IS NOT NULL AND entry_month BETWEEN 1 AND 12
    ) ON country, port, state, visa, mode INTO NAME lookup VALUE code
), shares AS (
    SELECT *, entry_year::BIGINT * 12 + entry_month AS month, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY lookup, entry_year, entry_month) AS share
    FROM codes
    GROUP BY lookup, entry_year, entry_month, code
)
SELECT now.lookup, now.entry_year, now.entry_month, sum(now.n)::BIGINT AS arrivals,
    1 - sum(least(now.share, coalesce(earlier.share, 0))) AS shifted_share
FROM shares now
LEFT JOIN shares earlier ON earlier.lookup = now.lookup AND earlier.code = now.code AND earlier.month = now.month - 1
WHERE now.month - 1 IN (SELECT month FROM shares)
GROUP BY ALL
