-- uses: dim_airport, delivered_airports
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, fault)
    FROM delivered_airports
    WHERE fault IS NULL AND ident IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ident ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(ident IN (SELECT ident FROM dim_airport), 'updated', 'inserted') AS outcome FROM winners
UNION ALL
SELECT *, 'kept' FROM dim_airport ANTI JOIN winners USING (ident)
