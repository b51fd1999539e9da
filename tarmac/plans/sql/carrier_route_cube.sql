SELECT CASE grouping(op_unique_carrier, origin_airport_id, dest_airport_id) WHEN 0 THEN 'carrier_route' WHEN 3 THEN 'carrier' WHEN 4 THEN 'route' ELSE 'all' END AS level,
    op_unique_carrier, origin_airport_id, dest_airport_id,
    count(*)::BIGINT AS flights,
    avg(dep_delay_new) AS avg_dep_delay,
    avg(arr_delay_new) AS avg_arr_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_del15 = 1) / nullif(count(dep_del15), 0) AS dep_delayed_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct
FROM normalized GROUP BY GROUPING SETS ((op_unique_carrier, origin_airport_id, dest_airport_id), (op_unique_carrier), (origin_airport_id, dest_airport_id), ())
