SELECT DISTINCT 'cancelled' AS column_name, cancelled::VARCHAR AS value FROM cleaned
UNION SELECT DISTINCT 'diverted', diverted::VARCHAR FROM cleaned
UNION SELECT DISTINCT 'op_unique_carrier', op_unique_carrier FROM cleaned
UNION SELECT DISTINCT 'origin_state_abr', origin_state_abr FROM cleaned
UNION SELECT DISTINCT 'dest_state_abr', dest_state_abr FROM cleaned
UNION SELECT DISTINCT 'cancellation_code', cancellation_code FROM cleaned
UNION SELECT DISTINCT 'div1_airport', div1_airport FROM cleaned
UNION SELECT DISTINCT 'div2_airport', div2_airport FROM cleaned
