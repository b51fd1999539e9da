WITH top AS (SELECT origin_airport_id, dest_airport_id FROM normalized GROUP BY ALL
             ORDER BY count(*) DESC, origin_airport_id, dest_airport_id LIMIT 1),
rows AS (SELECT n.* FROM normalized n JOIN top USING (origin_airport_id, dest_airport_id))
SELECT origin_airport_id, dest_airport_id,
    CASE grouping(op_unique_carrier, time_bucket, day_of_week) WHEN 7 THEN 'all' WHEN 3 THEN 'carrier' WHEN 5 THEN 'time_bucket' ELSE 'day_of_week' END AS dimension,
    CASE grouping(op_unique_carrier, time_bucket, day_of_week) WHEN 3 THEN op_unique_carrier WHEN 5 THEN time_bucket WHEN 6 THEN day_of_week::VARCHAR END AS value,
    count(*)::BIGINT AS flights,
    avg(dep_delay_new) AS avg_dep_delay,
    avg(arr_delay_new) AS avg_arr_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_del15 = 1) / nullif(count(dep_del15), 0) AS dep_delayed_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct
FROM rows
GROUP BY GROUPING SETS ((origin_airport_id, dest_airport_id), (origin_airport_id, dest_airport_id, op_unique_carrier),
    (origin_airport_id, dest_airport_id, time_bucket), (origin_airport_id, dest_airport_id, day_of_week))
