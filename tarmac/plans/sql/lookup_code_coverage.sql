SELECT 'op_unique_carrier' AS column_name, op_unique_carrier::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE op_unique_carrier IS NOT NULL AND op_unique_carrier::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'UNIQUE_CARRIERS') GROUP BY op_unique_carrier
UNION ALL SELECT 'cancellation_code' AS column_name, cancellation_code::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE cancellation_code IS NOT NULL AND cancellation_code::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'CANCELLATION') GROUP BY cancellation_code
UNION ALL SELECT 'origin_state_abr' AS column_name, origin_state_abr::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE origin_state_abr IS NOT NULL AND origin_state_abr::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'STATE_ABR_AVIATION') GROUP BY origin_state_abr
UNION ALL SELECT 'dest_state_abr' AS column_name, dest_state_abr::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE dest_state_abr IS NOT NULL AND dest_state_abr::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'STATE_ABR_AVIATION') GROUP BY dest_state_abr
UNION ALL SELECT 'distance_group' AS column_name, distance_group::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE distance_group IS NOT NULL AND distance_group::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'DISTANCE_GROUP_250') GROUP BY distance_group
UNION ALL SELECT 'div_airport_landings' AS column_name, div_airport_landings::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE div_airport_landings IS NOT NULL AND div_airport_landings::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'DIVERSIONS') GROUP BY div_airport_landings
UNION ALL SELECT 'day_of_week' AS column_name, day_of_week::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE day_of_week IS NOT NULL AND day_of_week::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'WEEKDAYS') GROUP BY day_of_week
UNION ALL SELECT 'month' AS column_name, month::VARCHAR AS code, count(*)::BIGINT AS rows FROM normalized WHERE month IS NOT NULL AND month::VARCHAR NOT IN (SELECT code FROM code_tables WHERE lookup = 'MONTHS') GROUP BY month
UNION ALL SELECT 'origin_airport_id', origin_airport_id::VARCHAR, count(*)::BIGINT FROM normalized WHERE origin_airport_id IS NOT NULL AND origin_airport_id NOT IN (SELECT airport_id FROM airports) GROUP BY origin_airport_id
UNION ALL SELECT 'dest_airport_id', dest_airport_id::VARCHAR, count(*)::BIGINT FROM normalized WHERE dest_airport_id IS NOT NULL AND dest_airport_id NOT IN (SELECT airport_id FROM airports) GROUP BY dest_airport_id
