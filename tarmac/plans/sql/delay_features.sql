WITH f AS (
    SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
        CASE WHEN dep_delay_new IS NULL THEN NULL WHEN dep_delay_new >= 15 THEN 1 ELSE 0 END AS dep_late15,
        CASE WHEN dep_delay_new IS NULL OR crs_dep_time IS NULL OR dep_time IS NULL THEN NULL
             WHEN dep_delay_new > 0 THEN dep_delay_new
             ELSE -(((floor(crs_dep_time / 100) * 60 + crs_dep_time % 100) - (floor(dep_time / 100) * 60 + dep_time % 100)) % 1440 + 1440) % 1440 END::DOUBLE AS signed_dep_delay,
        CASE WHEN arr_delay_new IS NULL THEN NULL WHEN arr_delay_new >= 15 THEN 1 ELSE 0 END AS arr_late15,
        CASE WHEN arr_delay_new IS NULL OR crs_arr_time IS NULL OR arr_time IS NULL THEN NULL
             WHEN arr_delay_new > 0 THEN arr_delay_new
             ELSE -(((floor(crs_arr_time / 100) * 60 + crs_arr_time % 100) - (floor(arr_time / 100) * 60 + arr_time % 100)) % 1440 + 1440) % 1440 END::DOUBLE AS signed_arr_delay
    FROM normalized)
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    dep_late15::INTEGER AS dep_late15, signed_dep_delay,
    CASE WHEN signed_dep_delay IS NOT NULL THEN least(12, greatest(-2, floor(signed_dep_delay / 15))) END::INTEGER AS dep_delay_group,
    arr_late15::INTEGER AS arr_late15, signed_arr_delay,
    CASE WHEN signed_arr_delay IS NOT NULL THEN least(12, greatest(-2, floor(signed_arr_delay / 15))) END::INTEGER AS arr_delay_group
FROM f
