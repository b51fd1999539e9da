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
),
report_dates AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)::TIMESTAMP) + INTERVAL 1 MONTH,
        date_trunc('month', max(valid_from)::TIMESTAMP) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::TIMESTAMPTZ AS as_of
    FROM versions
),
standing AS (
    SELECT as_of, op_unique_carrier, year(fl_date)::INTEGER AS year, month(fl_date)::INTEGER AS month, version_no, cancelled,
        CASE WHEN cancelled = 1 THEN NULL ELSE dep_delay_new END AS dep_delay,
        CASE WHEN cancelled = 1 THEN NULL ELSE arr_delay_new END AS arr_delay,
        CASE WHEN cancelled = 1 THEN NULL WHEN dep_del15 = 1 AND dep_delay_new < 15 THEN 0
             WHEN dep_del15 = 0 AND dep_delay_new > 15 THEN 1 ELSE dep_del15 END AS dep_late,
        CASE WHEN cancelled = 1 THEN NULL WHEN arr_del15 = 1 AND arr_delay_new < 15 THEN 0
             WHEN arr_del15 = 0 AND arr_delay_new > 15 THEN 1 ELSE arr_del15 END AS arr_late
    FROM report_dates JOIN versions ON valid_from < as_of
    QUALIFY version_no = max(version_no) OVER (PARTITION BY as_of, fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id)
)
SELECT as_of, op_unique_carrier, year, month,
    count(*)::BIGINT AS flights,
    avg(dep_delay) AS avg_dep_delay,
    avg(arr_delay) AS avg_arr_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_late = 1) / nullif(count(dep_late), 0) AS dep_delayed_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_late = 0) / nullif(count(arr_late), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct,
    count(*) FILTER (WHERE version_no > 1)::BIGINT AS revised_flights
FROM standing GROUP BY ALL
