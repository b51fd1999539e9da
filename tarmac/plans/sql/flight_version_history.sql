WITH reported AS (
    SELECT *, row(origin_city_name, origin_state_abr, dest_city_name, dest_state_abr, crs_dep_time, dep_time, dep_delay_new, dep_del15, crs_arr_time, arr_time, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div_reached_dest, div_arr_delay, div_distance, div1_airport, div2_airport) AS reported
    FROM conformed
    WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
      AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
),
changed AS (
    SELECT *
    FROM reported
    WINDOW landed AS (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id ORDER BY landed_at, file_name, line_no)
    QUALIFY row_number() OVER landed = 1 OR reported IS DISTINCT FROM lag(reported) OVER landed
),
versions AS (
    SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, origin_city_name, origin_state_abr, dest_airport_id, dest_city_name, dest_state_abr, crs_dep_time, dep_time, dep_delay_new, dep_del15, crs_arr_time, arr_time, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div_reached_dest, div_arr_delay, div_distance, div1_airport, div2_airport,
        (row_number() OVER landed)::INTEGER AS version_no,
        landed_at AS valid_from,
        lead(landed_at) OVER landed AS valid_to
    FROM changed
    WINDOW landed AS (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id ORDER BY landed_at, file_name, line_no)
)
SELECT * FROM versions
