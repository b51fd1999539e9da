SELECT n.dest_airport_id, a.airport_code, a.airport_name, n.* EXCLUDE (dest_airport_id)
FROM (SELECT dest_airport_id,
    count(*)::BIGINT AS flights,
    avg(dep_delay_new) AS avg_dep_delay,
    avg(arr_delay_new) AS avg_arr_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_del15 = 1) / nullif(count(dep_del15), 0) AS dep_delayed_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct
    FROM normalized GROUP BY dest_airport_id) n
LEFT JOIN airports a ON a.airport_id = n.dest_airport_id
