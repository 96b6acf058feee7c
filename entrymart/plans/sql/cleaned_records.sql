-- Every raw record with its dates and birth year converted. The bounds are the years 1 and 9999.
SELECT * REPLACE (
    CASE WHEN arrdate <> 0 AND floor(arrdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + try_cast(floor(arrdate) AS INT) END AS arrdate,
    CASE WHEN depdate <> 0 AND floor(depdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + try_cast(floor(depdate) AS INT) END AS depdate,
    CASE WHEN biryear BETWEEN 1900 AND 2016 THEN try_cast(trunc(biryear) AS INT) END AS biryear
)
FROM i94_records
