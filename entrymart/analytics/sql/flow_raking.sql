-- uses: fact_immigration
WITH RECURSIVE routes AS (
    SELECT origin_country_code, port_code, us_state_code, count(*) AS arrivals FROM fact_immigration GROUP BY ALL
), matches AS (
    SELECT 0 AS margin, origin_country_code AS code
    FROM stage_immigration JOIN (SELECT DISTINCT origin_country_code FROM routes) ON origin_country_code::DOUBLE = i94res
    UNION ALL SELECT 1, i94port FROM stage_immigration WHERE i94port IN (SELECT port_code FROM routes)
    UNION ALL SELECT 2, i94addr FROM stage_immigration WHERE i94addr IN (SELECT us_state_code FROM routes)
), targets AS (
    SELECT margin, code,
        count(*) / sum(count(*)) OVER (PARTITION BY margin) * (SELECT count(*) FROM stage_immigration) AS target
    FROM matches
    GROUP BY margin, code
), fitted AS (
    SELECT 0 AS step, *, arrivals::DOUBLE AS adjusted_arrivals FROM routes
    UNION ALL
    SELECT step + 1, origin_country_code, port_code, us_state_code, arrivals,
        adjusted_arrivals * target / sum(adjusted_arrivals) OVER (PARTITION BY code)
    FROM fitted
    JOIN targets ON margin = step % 3 AND code = [origin_country_code, port_code, us_state_code][step % 3 + 1]
    WHERE step < 30
)
SELECT * EXCLUDE (step) FROM fitted WHERE step = 30
