SELECT * FROM city_demographics
EXCEPT
SELECT * FROM city_demographics WHERE COLUMNS(*) IS NULL
