WITH timed AS (
    SELECT *, crs_arr_time // 100 * 60 + crs_arr_time % 100 + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END + arr_delay_new AS arrives
    FROM normalized WHERE crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
),
met AS (
    SELECT origin_airport_id, dest_airport_id, deadline_hour, op_unique_carrier, op_carrier_fl_num, crs_dep_time, crs_arr_time,
        count(*)::BIGINT AS flights,
        100.0::DOUBLE * count(*) FILTER (WHERE arrives <= 60 * deadline_hour) / count(*) AS met_pct
    FROM timed, (SELECT unnest(range(1, 25))::INTEGER AS deadline_hour)
    GROUP BY ALL
)
SELECT * FROM met
WHERE flights >= 30 AND met_pct >= 90
QUALIFY row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id, deadline_hour
    ORDER BY crs_dep_time DESC, met_pct DESC, op_unique_carrier, op_carrier_fl_num, crs_arr_time) = 1
