SELECT CASE grouping(month, day_of_week) WHEN 0 THEN 'cell' WHEN 1 THEN 'month' WHEN 2 THEN 'weekday' ELSE 'all' END AS level,
    month, day_of_week, count(*)::BIGINT AS flights, 100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct
FROM normalized GROUP BY CUBE (month, day_of_week)
