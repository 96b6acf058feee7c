-- uses: dim_port
-- One place per port.
SELECT * FROM dim_port QUALIFY row_number() OVER (PARTITION BY port_code ORDER BY city_name, state_code) = 1
