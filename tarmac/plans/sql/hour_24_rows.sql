SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, dep_time, arr_time, floor(dep_time / 100)::INTEGER AS dep_hour, floor(arr_time / 100)::INTEGER AS arr_hour
FROM cleaned WHERE floor(dep_time / 100) = 24 OR floor(arr_time / 100) = 24
