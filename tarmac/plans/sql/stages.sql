-- Reference definitions of the flight stages in DuckDB SQL, written independently of the
-- Spark code so tests can compare the two. Used as the WITH list in front of a report query;
-- it reads the views ontime_rows, airports and code_tables.
stripped AS (
    SELECT
        *,
        regexp_replace(op_unique_carrier, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_carrier,
        regexp_replace(origin_state_abr, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_origin_state,
        regexp_replace(dest_state_abr, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_dest_state,
        regexp_replace(origin_city_name, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_origin_city,
        regexp_replace(dest_city_name, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_dest_city,
        regexp_replace(cancellation_code, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_cancellation,
        regexp_replace(div1_airport, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_div1,
        regexp_replace(div2_airport, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_div2
    FROM ontime_rows
),
sentinel AS (
    SELECT
        *,
        CASE WHEN s_origin_city IN ('nan', 'NAN') THEN NULL ELSE s_origin_city END AS n_origin_city,
        CASE WHEN s_dest_city IN ('nan', 'NAN') THEN NULL ELSE s_dest_city END AS n_dest_city
    FROM stripped
),
conformed AS (
    SELECT
        landed_at,
        file_name,
        line_no,
        fl_date AS raw_date,
        op_unique_carrier AS raw_carrier,
        CASE WHEN regexp_full_match(fl_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)')
             THEN try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') END AS fl_date,
        upper(CASE WHEN s_carrier IN ('nan', 'NAN') THEN NULL ELSE s_carrier END) AS op_unique_carrier,
        op_carrier_fl_num::INTEGER AS op_carrier_fl_num,
        origin_airport_id::BIGINT AS origin_airport_id,
        array_to_string(list_transform(regexp_extract_all(n_origin_city, '\p{L}+|\P{L}+'),
            lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS origin_city_name,
        upper(CASE WHEN s_origin_state IN ('nan', 'NAN') THEN NULL ELSE s_origin_state END) AS origin_state_abr,
        dest_airport_id::BIGINT AS dest_airport_id,
        array_to_string(list_transform(regexp_extract_all(n_dest_city, '\p{L}+|\P{L}+'),
            lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS dest_city_name,
        upper(CASE WHEN s_dest_state IN ('nan', 'NAN') THEN NULL ELSE s_dest_state END) AS dest_state_abr,
        crs_dep_time::INTEGER AS crs_dep_time,
        dep_time::INTEGER AS dep_time,
        CASE WHEN isnan(dep_delay_new) THEN NULL ELSE dep_delay_new END AS dep_delay_new,
        CASE WHEN isnan(dep_del15) THEN NULL ELSE trunc(dep_del15) END::INTEGER AS dep_del15,
        crs_arr_time::INTEGER AS crs_arr_time,
        arr_time::INTEGER AS arr_time,
        CASE WHEN isnan(arr_delay_new) THEN NULL ELSE arr_delay_new END AS arr_delay_new,
        CASE WHEN isnan(arr_del15) THEN NULL ELSE trunc(arr_del15) END::INTEGER AS arr_del15,
        CASE WHEN regexp_full_match(cancelled, '[+-]?(\d+(\.\d*)?|\.\d+)')
             THEN trunc(TRY_CAST(cancelled AS DOUBLE))::INTEGER ELSE 0 END AS cancelled,
        upper(CASE WHEN s_cancellation IN ('nan', 'NAN') THEN NULL ELSE s_cancellation END) AS cancellation_code,
        CASE WHEN regexp_full_match(diverted, '[+-]?(\d+(\.\d*)?|\.\d+)')
             THEN trunc(TRY_CAST(diverted AS DOUBLE))::INTEGER ELSE 0 END AS diverted,
        CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
        distance_group::INTEGER AS distance_group,
        CASE WHEN isnan(carrier_delay) THEN NULL ELSE carrier_delay END AS carrier_delay,
        CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END AS weather_delay,
        CASE WHEN isnan(nas_delay) THEN NULL ELSE nas_delay END AS nas_delay,
        CASE WHEN isnan(security_delay) THEN NULL ELSE security_delay END AS security_delay,
        CASE WHEN isnan(late_aircraft_delay) THEN NULL ELSE late_aircraft_delay END AS late_aircraft_delay,
        div_airport_landings::INTEGER AS div_airport_landings,
        CASE WHEN isnan(div_reached_dest) THEN NULL ELSE trunc(div_reached_dest) END::INTEGER AS div_reached_dest,
        CASE WHEN isnan(div_arr_delay) THEN NULL ELSE div_arr_delay END AS div_arr_delay,
        CASE WHEN isnan(div_distance) THEN NULL ELSE div_distance END AS div_distance,
        upper(CASE WHEN s_div1 IN ('nan', 'NAN') THEN NULL ELSE s_div1 END) AS div1_airport,
        upper(CASE WHEN s_div2 IN ('nan', 'NAN') THEN NULL ELSE s_div2 END) AS div2_airport
    FROM sentinel
),
cleaned_ordered AS (
    SELECT *
    FROM conformed
    WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
      AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id
        ORDER BY landed_at, file_name, line_no) = 1
),
cleaned AS (
    SELECT * EXCLUDE (landed_at, file_name, line_no, raw_date, raw_carrier) FROM cleaned_ordered
),
normalized AS (
    SELECT
        fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, origin_city_name, origin_state_abr,
        dest_airport_id, dest_city_name, dest_state_abr,
        CASE WHEN crs_dep_time = 2400 THEN 0 ELSE crs_dep_time END AS crs_dep_time,
        CASE WHEN dep_time = 2400 THEN 0 ELSE dep_time END AS dep_time,
        CASE WHEN cancelled = 1 THEN NULL ELSE dep_delay_new END AS dep_delay_new,
        CASE WHEN cancelled = 1 THEN NULL
             WHEN dep_del15 = 1 AND dep_delay_new < 15 THEN 0
             WHEN dep_del15 = 0 AND dep_delay_new > 15 THEN 1
             ELSE dep_del15 END AS dep_del15,
        CASE WHEN crs_arr_time = 2400 THEN 0 ELSE crs_arr_time END AS crs_arr_time,
        CASE WHEN arr_time = 2400 THEN 0 ELSE arr_time END AS arr_time,
        CASE WHEN cancelled = 1 THEN NULL ELSE arr_delay_new END AS arr_delay_new,
        CASE WHEN cancelled = 1 THEN NULL
             WHEN arr_del15 = 1 AND arr_delay_new < 15 THEN 0
             WHEN arr_del15 = 0 AND arr_delay_new > 15 THEN 1
             ELSE arr_del15 END AS arr_del15,
        cancelled, cancellation_code, diverted, distance, distance_group,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
        div_airport_landings, div_reached_dest, div_arr_delay, div_distance, div1_airport, div2_airport,
        year(fl_date)::INTEGER AS year,
        quarter(fl_date)::INTEGER AS quarter,
        month(fl_date)::INTEGER AS month,
        isodow(fl_date)::INTEGER AS day_of_week,
        day(fl_date)::INTEGER AS day_of_month,
        floor(CASE WHEN crs_dep_time = 2400 THEN 0 ELSE crs_dep_time END / 100)::INTEGER AS crs_dep_hour,
        floor(CASE WHEN crs_arr_time = 2400 THEN 0 ELSE crs_arr_time END / 100)::INTEGER AS crs_arr_hour,
        floor(CASE WHEN dep_time = 2400 THEN 0 ELSE dep_time END / 100)::INTEGER AS dep_hour,
        floor(CASE WHEN arr_time = 2400 THEN 0 ELSE arr_time END / 100)::INTEGER AS arr_hour,
        CASE
            WHEN crs_dep_time IS NULL THEN NULL
            WHEN floor(CASE WHEN crs_dep_time = 2400 THEN 0 ELSE crs_dep_time END / 100) BETWEEN 0 AND 5 THEN 'Late Night/Early Morning'
            WHEN floor(CASE WHEN crs_dep_time = 2400 THEN 0 ELSE crs_dep_time END / 100) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN floor(CASE WHEN crs_dep_time = 2400 THEN 0 ELSE crs_dep_time END / 100) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN floor(CASE WHEN crs_dep_time = 2400 THEN 0 ELSE crs_dep_time END / 100) BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night'
        END AS time_bucket
    FROM cleaned
)
