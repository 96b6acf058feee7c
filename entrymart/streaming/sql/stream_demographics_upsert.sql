-- uses: delivered_cities
SELECT * EXCLUDE (fault)
FROM delivered_cities
WHERE fault IS NULL AND city IS NOT NULL AND state_code IS NOT NULL AND race IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, state_code, race ORDER BY file_name DESC, line_no DESC) = 1
