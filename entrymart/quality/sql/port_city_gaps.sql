-- uses: dim_port
WITH cities AS (
    SELECT lower(city) AS city, state_code,
        regexp_replace(lower(city), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare_city,
        regexp_replace(upper(state_code), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare_state
    FROM city_demographics
)
SELECT *,
    CASE
        WHEN EXISTS (FROM cities WHERE bare_city = lower(city_name) AND bare_state = upper(p.state_code)) THEN 'spelling'
        WHEN EXISTS (FROM cities WHERE bare_city = lower(city_name)) THEN 'other_state'
        ELSE 'absent'
    END AS reason
FROM dim_port p
WHERE NOT EXISTS (FROM cities c WHERE c.city = lower(city_name) AND c.state_code = p.state_code)
