SELECT op_unique_carrier, count(*)::BIGINT AS flights, count(arr_del15)::BIGINT AS arrived,
    count(*) FILTER (WHERE arr_del15 = 0)::BIGINT AS on_time,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / count(*) AS on_time_pct_scheduled
FROM normalized GROUP BY op_unique_carrier
