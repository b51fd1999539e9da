SELECT 'flight_columns' AS scope, coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows
FROM (SELECT count(*) AS n FROM ontime_rows GROUP BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, origin_city_name, origin_state_abr, dest_airport_id, dest_city_name, dest_state_abr, crs_dep_time, dep_time, dep_delay_new, dep_del15, crs_arr_time, arr_time, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div_reached_dest, div_arr_delay, div_distance, div1_airport, div2_airport)
UNION ALL SELECT 'all_columns', coalesce(sum(n - 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM ontime_rows GROUP BY file_name, line_no, landed_at, fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, origin, origin_city_name, origin_state_abr, dest_airport_id, dest, dest_city_name, dest_state_abr, crs_dep_time, dep_time, dep_delay_new, dep_del15, taxi_out, wheels_off, crs_arr_time, arr_time, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div_reached_dest, div_arr_delay, div_distance, div1_airport, div2_airport)
