SELECT 'raw' AS stage, column_name, nulls FROM (UNPIVOT (SELECT (count(*) - count(fl_date))::BIGINT AS fl_date, (count(*) - count(op_unique_carrier))::BIGINT AS op_unique_carrier, (count(*) - count(op_carrier_fl_num))::BIGINT AS op_carrier_fl_num, (count(*) - count(origin_airport_id))::BIGINT AS origin_airport_id, (count(*) - count(origin_city_name))::BIGINT AS origin_city_name, (count(*) - count(origin_state_abr))::BIGINT AS origin_state_abr, (count(*) - count(dest_airport_id))::BIGINT AS dest_airport_id, (count(*) - count(dest_city_name))::BIGINT AS dest_city_name, (count(*) - count(dest_state_abr))::BIGINT AS dest_state_abr, (count(*) - count(crs_dep_time))::BIGINT AS crs_dep_time, (count(*) - count(dep_time))::BIGINT AS dep_time, (count(*) - count(dep_delay_new))::BIGINT AS dep_delay_new, (count(*) - count(dep_del15))::BIGINT AS dep_del15, (count(*) - count(crs_arr_time))::BIGINT AS crs_arr_time, (count(*) - count(arr_time))::BIGINT AS arr_time, (count(*) - count(arr_delay_new))::BIGINT AS arr_delay_new, (count(*) - count(arr_del15))::BIGINT AS arr_del15, (count(*) - count(cancelled))::BIGINT AS cancelled, (count(*) - count(cancellation_code))::BIGINT AS cancellation_code, (count(*) - count(diverted))::BIGINT AS diverted, (count(*) - count(distance))::BIGINT AS distance, (count(*) - count(distance_group))::BIGINT AS distance_group, (count(*) - count(carrier_delay))::BIGINT AS carrier_delay, (count(*) - count(weather_delay))::BIGINT AS weather_delay, (count(*) - count(nas_delay))::BIGINT AS nas_delay, (count(*) - count(security_delay))::BIGINT AS security_delay, (count(*) - count(late_aircraft_delay))::BIGINT AS late_aircraft_delay, (count(*) - count(div_airport_landings))::BIGINT AS div_airport_landings, (count(*) - count(div_reached_dest))::BIGINT AS div_reached_dest, (count(*) - count(div_arr_delay))::BIGINT AS div_arr_delay, (count(*) - count(div_distance))::BIGINT AS div_distance, (count(*) - count(div1_airport))::BIGINT AS div1_airport, (count(*) - count(div2_airport))::BIGINT AS div2_airport FROM ontime_rows) ON fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, origin_city_name, origin_state_abr, dest_airport_id, dest_city_name, dest_state_abr, crs_dep_time, dep_time, dep_delay_new, dep_del15, crs_arr_time, arr_time, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div_reached_dest, div_arr_delay, div_distance, div1_airport, div2_airport INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'normalized' AS stage, column_name, nulls FROM (UNPIVOT (SELECT (count(*) - count(fl_date))::BIGINT AS fl_date, (count(*) - count(op_unique_carrier))::BIGINT AS op_unique_carrier, (count(*) - count(op_carrier_fl_num))::BIGINT AS op_carrier_fl_num, (count(*) - count(origin_airport_id))::BIGINT AS origin_airport_id, (count(*) - count(origin_city_name))::BIGINT AS origin_city_name, (count(*) - count(origin_state_abr))::BIGINT AS origin_state_abr, (count(*) - count(dest_airport_id))::BIGINT AS dest_airport_id, (count(*) - count(dest_city_name))::BIGINT AS dest_city_name, (count(*) - count(dest_state_abr))::BIGINT AS dest_state_abr, (count(*) - count(crs_dep_time))::BIGINT AS crs_dep_time, (count(*) - count(dep_time))::BIGINT AS dep_time, (count(*) - count(dep_delay_new))::BIGINT AS dep_delay_new, (count(*) - count(dep_del15))::BIGINT AS dep_del15, (count(*) - count(crs_arr_time))::BIGINT AS crs_arr_time, (count(*) - count(arr_time))::BIGINT AS arr_time, (count(*) - count(arr_delay_new))::BIGINT AS arr_delay_new, (count(*) - count(arr_del15))::BIGINT AS arr_del15, (count(*) - count(cancelled))::BIGINT AS cancelled, (count(*) - count(cancellation_code))::BIGINT AS cancellation_code, (count(*) - count(diverted))::BIGINT AS diverted, (count(*) - count(distance))::BIGINT AS distance, (count(*) - count(distance_group))::BIGINT AS distance_group, (count(*) - count(carrier_delay))::BIGINT AS carrier_delay, (count(*) - count(weather_delay))::BIGINT AS weather_delay, (count(*) - count(nas_delay))::BIGINT AS nas_delay, (count(*) - count(security_delay))::BIGINT AS security_delay, (count(*) - count(late_aircraft_delay))::BIGINT AS late_aircraft_delay, (count(*) - count(div_airport_landings))::BIGINT AS div_airport_landings, (count(*) - count(div_reached_dest))::BIGINT AS div_reached_dest, (count(*) - count(div_arr_delay))::BIGINT AS div_arr_delay, (count(*) - count(div_distance))::BIGINT AS div_distance, (count(*) - count(div1_airport))::BIGINT AS div1_airport, (count(*) - count(div2_airport))::BIGINT AS div2_airport, (count(*) - count(year))::BIGINT AS year, (count(*) - count(quarter))::BIGINT AS quarter, (count(*) - count(month))::BIGINT AS month, (count(*) - count(day_of_week))::BIGINT AS day_of_week, (count(*) - count(day_of_month))::BIGINT AS day_of_month, (count(*) - count(crs_dep_hour))::BIGINT AS crs_dep_hour, (count(*) - count(crs_arr_hour))::BIGINT AS crs_arr_hour, (count(*) - count(dep_hour))::BIGINT AS dep_hour, (count(*) - count(arr_hour))::BIGINT AS arr_hour, (count(*) - count(time_bucket))::BIGINT AS time_bucket FROM normalized) ON fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, origin_city_name, origin_state_abr, dest_airport_id, dest_city_name, dest_state_abr, crs_dep_time, dep_time, dep_delay_new, dep_del15, crs_arr_time, arr_time, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div_reached_dest, div_arr_delay, div_distance, div1_airport, div2_airport, year, quarter, month, day_of_week, day_of_month, crs_dep_hour, crs_arr_hour, dep_hour, arr_hour, time_bucket INTO NAME column_name VALUE nulls)
