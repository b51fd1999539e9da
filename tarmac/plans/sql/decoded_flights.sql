SELECT n.*,
    (SELECT description FROM code_tables c WHERE c.lookup = 'UNIQUE_CARRIERS' AND c.code = n.op_unique_carrier::VARCHAR LIMIT 1) AS carrier_name,
    (SELECT description FROM code_tables c WHERE c.lookup = 'CANCELLATION' AND c.code = n.cancellation_code::VARCHAR LIMIT 1) AS cancellation_reason,
    (SELECT description FROM code_tables c WHERE c.lookup = 'MONTHS' AND c.code = n.month::VARCHAR LIMIT 1) AS month_name,
    (SELECT description FROM code_tables c WHERE c.lookup = 'QUARTERS' AND c.code = n.quarter::VARCHAR LIMIT 1) AS quarter_name,
    (SELECT description FROM code_tables c WHERE c.lookup = 'WEEKDAYS' AND c.code = n.day_of_week::VARCHAR LIMIT 1) AS weekday_name,
    (SELECT description FROM code_tables c WHERE c.lookup = 'DISTANCE_GROUP_250' AND c.code = n.distance_group::VARCHAR LIMIT 1) AS distance_band,
    (SELECT description FROM code_tables c WHERE c.lookup = 'DIVERSIONS' AND c.code = n.div_airport_landings::VARCHAR LIMIT 1) AS diversion_desc,
    (SELECT description FROM code_tables c WHERE c.lookup = 'STATE_ABR_AVIATION' AND c.code = n.origin_state_abr::VARCHAR LIMIT 1) AS origin_state_name,
    (SELECT description FROM code_tables c WHERE c.lookup = 'STATE_ABR_AVIATION' AND c.code = n.dest_state_abr::VARCHAR LIMIT 1) AS dest_state_name,
    (SELECT airport_name FROM airports a WHERE a.airport_id = n.origin_airport_id) AS origin_airport_name,
    (SELECT airport_name FROM airports a WHERE a.airport_id = n.dest_airport_id) AS dest_airport_name
FROM normalized n
