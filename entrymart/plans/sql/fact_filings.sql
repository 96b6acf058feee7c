-- uses: stage_immigration, dimension_editions
-- The fact, with the filing day of the record that each row comes from.
WITH dims AS (SELECT * FROM dimension_editions WHERE edition = 'old')
SELECT cicid,
    try_cast(trunc(i94yr) AS INT) AS entry_year, try_cast(trunc(i94mon) AS INT) AS entry_month,
    country.code AS origin_country_code, port.code AS port_code, arrdate AS arrival_date,
    mode.code AS travel_mode_code, destination.code AS us_state_code, depdate AS departure_date,
    try_cast(trunc(i94bir) AS INT) AS age, visa.code AS visa_type_code, occup AS occupation, gender,
    biryear AS birth_year, dtaddto AS entry_date, airline, admnum AS admission_number, fltno AS flight_number,
    visatype AS visa_type, dtadfile
FROM stage_immigration
JOIN dims country ON country.label = 'I94RES' AND country.number = i94res
JOIN dims port ON port.label = 'I94PORT' AND port.code = i94port
JOIN dims destination ON destination.label = 'I94ADDR' AND destination.code = i94addr
JOIN dims visa ON visa.label = 'I94VISA' AND visa.number = i94visa
JOIN dims mode ON mode.label = 'I94MODE' AND mode.number = i94mode
