-- uses: dim_airport
WITH usable AS (
    SELECT ident, type, latitude, longitude, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
    FROM dim_airport
    WHERE ident IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
        AND regexp_full_match(latitude, '[+-]?\d+(\.\d+)?') AND regexp_full_match(longitude, '[+-]?\d+(\.\d+)?')
), nearest AS (
    -- 250 km are less than 2.25 degrees of latitude.
    SELECT a.ident, a.latitude, a.longitude, b.ident AS nearest_ident,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS distance_km
    FROM usable a
    JOIN usable b ON b.type = 'large_airport' AND b.ident <> a.ident AND b.lat BETWEEN a.lat - 2.25 AND a.lat + 2.25
    WHERE distance_km <= 250
    QUALIFY row_number() OVER (
        PARTITION BY a.ident, a.latitude, a.longitude ORDER BY (distance_km * 1e9)::BIGINT, b.ident
    ) = 1
)
SELECT * FROM (SELECT DISTINCT ident, latitude, longitude FROM usable) LEFT JOIN nearest USING (ident, latitude, longitude)
