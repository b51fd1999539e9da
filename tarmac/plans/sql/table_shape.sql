SELECT 'raw' AS stage, (SELECT count(*) FROM ontime_rows)::BIGINT AS rows, 33 AS column_count,
    'fl_date,op_unique_carrier,op_carrier_fl_num,origin_airport_id,origin_city_name,origin_state_abr,dest_airport_id,dest_city_name,dest_state_abr,crs_dep_time,dep_time,dep_delay_new,dep_del15,crs_arr_time,arr_time,arr_delay_new,arr_del15,cancelled,cancellation_code,diverted,distance,distance_group,carrier_delay,weather_delay,nas_delay,security_delay,late_aircraft_delay,div_airport_landings,div_reached_dest,div_arr_delay,div_distance,div1_airport,div2_airport' AS column_names
UNION ALL SELECT 'clean', (SELECT count(*) FROM cleaned)::BIGINT, 33, 'fl_date,op_unique_carrier,op_carrier_fl_num,origin_airport_id,origin_city_name,origin_state_abr,dest_airport_id,dest_city_name,dest_state_abr,crs_dep_time,dep_time,dep_delay_new,dep_del15,crs_arr_time,arr_time,arr_delay_new,arr_del15,cancelled,cancellation_code,diverted,distance,distance_group,carrier_delay,weather_delay,nas_delay,security_delay,late_aircraft_delay,div_airport_landings,div_reached_dest,div_arr_delay,div_distance,div1_airport,div2_airport'
UNION ALL SELECT 'normalized', (SELECT count(*) FROM normalized)::BIGINT, 43,
    'fl_date,op_unique_carrier,op_carrier_fl_num,origin_airport_id,origin_city_name,origin_state_abr,dest_airport_id,dest_city_name,dest_state_abr,crs_dep_time,dep_time,dep_delay_new,dep_del15,crs_arr_time,arr_time,arr_delay_new,arr_del15,cancelled,cancellation_code,diverted,distance,distance_group,carrier_delay,weather_delay,nas_delay,security_delay,late_aircraft_delay,div_airport_landings,div_reached_dest,div_arr_delay,div_distance,div1_airport,div2_airport,year,quarter,month,day_of_week,day_of_month,crs_dep_hour,crs_arr_hour,dep_hour,arr_hour,time_bucket'
