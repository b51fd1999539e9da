WITH timed AS (
    SELECT *,
        fl_date::DATE + to_minutes((crs_dep_time // 100 * 60 + crs_dep_time % 100)::INTEGER) AS departs,
        fl_date::DATE + to_minutes((crs_arr_time // 100 * 60 + crs_arr_time % 100)::INTEGER)
            + CASE WHEN crs_arr_time < crs_dep_time THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS arrives
    FROM normalized
    WHERE crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
),
pairs AS (
    SELECT f.op_unique_carrier, f.origin_airport_id, f.dest_airport_id AS via_airport_id, s.dest_airport_id,
        date_diff('minute', f.arrives, s.departs) + s.dep_delay_new - f.arr_delay_new AS minutes_left
    FROM timed f
    JOIN timed s ON s.op_unique_carrier = f.op_unique_carrier AND s.origin_airport_id = f.dest_airport_id
        AND s.dest_airport_id <> f.origin_airport_id
        AND s.departs BETWEEN f.arrives + INTERVAL 30 MINUTE AND f.arrives + INTERVAL 240 MINUTE
)
SELECT op_unique_carrier, origin_airport_id, via_airport_id, dest_airport_id,
    count(*)::BIGINT AS connections,
    count(minutes_left)::BIGINT AS flown,
    count(*) FILTER (WHERE minutes_left < 30)::BIGINT AS missed,
    100.0::DOUBLE * count(*) FILTER (WHERE minutes_left < 30) / nullif(count(minutes_left), 0) AS missed_pct
FROM pairs GROUP BY ALL
