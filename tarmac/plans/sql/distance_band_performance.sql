SELECT n.computed_group, l.description, n.* EXCLUDE (computed_group)
FROM (SELECT CASE WHEN distance IS NOT NULL THEN least(11, floor(distance / 250) + 1) END::INTEGER AS computed_group,
    count(*)::BIGINT AS flights,
    avg(dep_delay_new) AS avg_dep_delay,
    avg(arr_delay_new) AS avg_arr_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_del15 = 1) / nullif(count(dep_del15), 0) AS dep_delayed_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct
    FROM normalized GROUP BY 1) n
LEFT JOIN (SELECT DISTINCT code, description FROM code_tables WHERE lookup = 'DISTANCE_GROUP_250') l ON n.computed_group::VARCHAR = l.code
