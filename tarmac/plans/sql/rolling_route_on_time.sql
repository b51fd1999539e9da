WITH d AS (
    SELECT origin_airport_id, dest_airport_id, fl_date::DATE AS flight_day, count(arr_del15) AS arrived,
        count(*) FILTER (WHERE arr_del15 = 0) AS on_time
    FROM normalized GROUP BY ALL)
SELECT a.origin_airport_id, a.dest_airport_id, a.flight_day,
    sum(b.arrived)::BIGINT AS arrived_7d, sum(b.on_time)::BIGINT AS on_time_7d,
    100.0::DOUBLE * sum(b.on_time) / nullif(sum(b.arrived), 0) AS on_time_pct_7d
FROM d a JOIN d b ON a.origin_airport_id = b.origin_airport_id AND a.dest_airport_id = b.dest_airport_id
    AND b.flight_day BETWEEN a.flight_day - INTERVAL 6 DAY AND a.flight_day
GROUP BY a.origin_airport_id, a.dest_airport_id, a.flight_day
