SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    CASE WHEN crs_dep_time IS NULL THEN NULL WHEN floor(crs_dep_time / 100) BETWEEN 0 AND 5 THEN '0001-0559'
         ELSE lpad(floor(crs_dep_time / 100)::INTEGER::VARCHAR, 2, '0') || '00-' || lpad(floor(crs_dep_time / 100)::INTEGER::VARCHAR, 2, '0') || '59' END AS dep_time_blk,
    CASE WHEN crs_arr_time IS NULL THEN NULL WHEN floor(crs_arr_time / 100) BETWEEN 0 AND 5 THEN '0001-0559'
         ELSE lpad(floor(crs_arr_time / 100)::INTEGER::VARCHAR, 2, '0') || '00-' || lpad(floor(crs_arr_time / 100)::INTEGER::VARCHAR, 2, '0') || '59' END AS arr_time_blk
FROM normalized
