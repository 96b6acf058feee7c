-- uses: dim_airport
WITH placed AS (
    SELECT ident, country_code, latitude, longitude,
        CASE WHEN regexp_full_match(latitude, '[+-]?\d+(\.\d+)?') THEN try_cast(latitude AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(longitude, '[+-]?\d+(\.\d+)?') THEN try_cast(longitude AS DOUBLE) END AS lon,
        abs(lat) <= 90 AND abs(lon) <= 180 AS on_globe, floor(lat / 5) AS north, floor(lon / 5) AS east
    FROM dim_airport
), cells AS (
    SELECT country_code, north, east, count(*) AS airports FROM placed WHERE on_globe GROUP BY ALL
)
SELECT ident, p.country_code, latitude, longitude,
    CASE
        WHEN lat IS NULL OR lon IS NULL THEN 'unreadable'
        WHEN NOT on_globe THEN if(abs(lon) <= 90 AND abs(lat) <= 180, 'swapped', 'off_the_globe')
        WHEN abs(lon) <= 90 AND mirrored.airports >= 5 * own.airports THEN 'swapped'
    END AS fault
FROM placed p
LEFT JOIN cells own ON own.country_code = p.country_code AND own.north = p.north AND own.east = p.east
LEFT JOIN cells mirrored
    ON mirrored.country_code = p.country_code AND mirrored.north = p.east AND mirrored.east = p.north
WHERE fault IS NOT NULL
