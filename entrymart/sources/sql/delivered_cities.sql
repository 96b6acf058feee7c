-- uses: delivered_lines
SELECT fields[1] AS city, fields[2] AS state, doubles[3] AS median_age, ints[4] AS male_population,
    ints[5] AS female_population, ints[6] AS total_population, ints[7] AS number_of_veterans, ints[8] AS foreign_born,
    doubles[9] AS average_household_size, fields[10] AS state_code, fields[11] AS race, ints[12] AS "count",
    file_name, line_no, fault
FROM delivered_lines
WHERE source = 'demographics'
