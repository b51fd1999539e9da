SELECT n.day_of_week, w.description AS weekday_name, n.* EXCLUDE (day_of_week)
FROM (SELECT day_of_week,
    count(*)::BIGINT AS flights,
    avg(dep_delay_new) AS avg_dep_delay,
    avg(arr_delay_new) AS avg_arr_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_del15 = 1) / nullif(count(dep_del15), 0) AS dep_delayed_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct
    FROM normalized GROUP BY day_of_week) n
LEFT JOIN (SELECT DISTINCT code, description FROM code_tables WHERE lookup = 'WEEKDAYS') w ON n.day_of_week::VARCHAR = w.code
