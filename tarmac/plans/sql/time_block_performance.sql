SELECT n.dep_time_blk, l.description, n.* EXCLUDE (dep_time_blk)
FROM (SELECT CASE WHEN crs_dep_time IS NULL THEN NULL WHEN floor(crs_dep_time / 100) BETWEEN 0 AND 5 THEN '0001-0559'
         ELSE lpad(floor(crs_dep_time / 100)::INTEGER::VARCHAR, 2, '0') || '00-' || lpad(floor(crs_dep_time / 100)::INTEGER::VARCHAR, 2, '0') || '59' END AS dep_time_blk,
    count(*)::BIGINT AS flights,
    avg(dep_delay_new) AS avg_dep_delay,
    avg(arr_delay_new) AS avg_arr_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_del15 = 1) / nullif(count(dep_del15), 0) AS dep_delayed_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct
    FROM normalized GROUP BY 1) n
LEFT JOIN (SELECT DISTINCT code, description FROM code_tables WHERE lookup = 'DEPARRBLK') l ON n.dep_time_blk = l.code
